"""Host topology queries based on template links and shared triggers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlens.operators import events, inventory, topology
from fleetlens.session import materialize
from fleetlens.sources import SourceLike, open_source
from fleetlens.sources.schemas import MAX_SEVERITY


def template_inheritance(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the templates that each real host inherits, directly or transitively."""
    source = open_source(spark, source)
    return (
        topology.resolve_inherited_templates(
            inventory.get_real_hosts(source), inventory.get_template_links(source)
        )
        .join(inventory.get_template_names(source), "templateid")
        .select("hostid", "templateid", "nome", "depth")
    )


def linked_host_clusters(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the connected components of monitored hosts linked by shared triggers."""
    source = open_source(spark, source)
    return topology.find_host_clusters(
        inventory.get_monitored_hosts(source),
        inventory.get_monitored_trigger_hosts(source),
    )


def problem_blast_radius(
    spark: SparkSession, source: SourceLike, severity: int = MAX_SEVERITY
) -> DataFrame:
    """Return hosts reachable via shared triggers from problems of ``severity``, with hop counts."""
    source = open_source(spark, source)
    trigger_hosts_df = materialize(inventory.get_monitored_trigger_hosts(source))
    problems_df = events.read_trigger_problems(source).filter(
        col("severity") == severity
    )
    origins_df = trigger_hosts_df.join(
        problems_df.select("triggerid").distinct(), "triggerid", "left_semi"
    )
    return topology.compute_host_distances(origins_df, trigger_hosts_df)
