"""Roll up problems and load metrics from triggers and items to hosts, groups and tags.

Groups and tags can be heavily skewed, with one covering most of the fleet. Facts are therefore
pre-aggregated per trigger or host, so only the aggregates fan out in the joins.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, struct, zeroifnull

from fleetlens.functions import bands
from fleetlens.functions.kinds import CPU
from fleetlens.functions.numbers import round_with_tolerance
from fleetlens.operators.reports import (
    top_n_per_group,
    compute_metric_stats,
    filter_by_kind,
)


def _aggregate_problems_by_trigger(problems: DataFrame) -> DataFrame:
    """Aggregate problems per trigger.

    Each problem has one trigger, so the counts are additive across distinct triggers.
    """
    return problems.groupBy("triggerid").agg(
        count("*").alias("problems"),
        F.max(struct("severity", "clock", "eventid", "name")).alias("worst"),
        F.max("severity").alias("worst_severity"),
        F.min("clock").alias("oldest"),
    )


def build_status_board(
    hosts: DataFrame, host_triggers: DataFrame, problems: DataFrame, now: int
) -> DataFrame:
    """Report each host's trigger and problem counts, most severe problem and oldest problem's age."""
    host_stats = (
        host_triggers.join(
            _aggregate_problems_by_trigger(problems), "triggerid", "left"
        )
        .groupBy("hostid")
        .agg(
            count("*").alias("triggers"),
            F.sum("problems").alias("problems"),
            F.max("worst").alias("worst"),
            F.min("oldest").alias("oldest"),
        )
    )
    return hosts.join(host_stats, "hostid", "left").select(
        "hostid",
        "host",
        zeroifnull("triggers").alias("trigger_count"),
        zeroifnull("problems").alias("problem_count"),
        col("worst.eventid").alias("worst_eventid"),
        col("worst.severity").alias("worst_severity"),
        col("worst.name").alias("worst_name"),
        (now - col("oldest")).alias("oldest_age_s"),
    )


def aggregate_group_problems(
    groups: DataFrame,
    memberships: DataFrame,
    host_triggers: DataFrame,
    problems: DataFrame,
) -> DataFrame:
    """Count hosts, hosts with problems and distinct problems per group.

    ``memberships`` must be deduplicated.
    """
    host_problems = host_triggers.join(
        _aggregate_problems_by_trigger(problems), "triggerid"
    )
    affected_hosts = host_problems.select(
        "hostid", lit(True).alias("troubled")
    ).distinct()
    host_counts = (
        memberships.join(affected_hosts, "hostid", "left")
        .groupBy("groupid")
        .agg(count("*").alias("hosts"), count("troubled").alias("hosts_with_problems"))
    )
    problem_counts = (
        memberships.join(host_problems, "hostid")
        .select("groupid", "triggerid", "problems", "worst_severity")
        .distinct()
        .groupBy("groupid")
        .agg(
            F.sum("problems").alias("problems"),
            F.max("worst_severity").alias("worst_severity"),
        )
    )
    return (
        groups.select("groupid", "name")
        .join(host_counts, "groupid", "left")
        .join(problem_counts, "groupid", "left")
        .fillna(0, ["hosts", "hosts_with_problems", "problems"])
    )


def compute_group_health(
    metrics: DataFrame,
    memberships: DataFrame,
    thresholds: Mapping[str, float] = bands.MEAN_THRESHOLDS,
) -> DataFrame:
    """Compute the sample-weighted mean, max and number of hosts in alert per group and kind.

    ``memberships`` must be deduplicated.
    """
    in_alert = bands.exceeds_threshold(col("tipo"), col("mean"), thresholds)
    return (
        compute_metric_stats(metrics, "hostid", "tipo")
        .join(memberships, "hostid")
        .groupBy("groupid", "tipo")
        .agg(
            count("*").alias("hosts"),
            F.sum("samples").alias("samples"),
            (F.sum(col("mean") * col("samples")) / F.sum("samples")).alias(
                "mean_value"
            ),
            F.max("greatest").alias("max_value"),
            count_if(in_alert).alias("hosts_in_alert"),
        )
    )


def get_busiest_hosts_per_tag(
    metrics: DataFrame, tags: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` hosts by mean CPU usage for each tag."""
    cpu_means = compute_metric_stats(filter_by_kind(metrics, CPU), "hostid").select(
        "hostid", round_with_tolerance("mean").alias("cpu_media")
    )
    tagged_hosts = tags.distinct().join(cpu_means, "hostid")
    ranked = top_n_per_group(
        tagged_hosts, ["chave", "valor"], [desc("cpu_media"), "hostid"], limit
    )
    return ranked.select("chave", "valor", "place", "hostid", "cpu_media")
