"""Data quality checks that explain why source rows are missing from the graph or reports."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from fleetlens.functions.kinds import KIND_KEYWORDS, metric_kind
from fleetlens.functions.numbers import is_finite
from fleetlens.operators import audit, inventory, samples
from fleetlens.operators.joins import prefilter_by_keys
from fleetlens.sources import Source
from fleetlens.sources.schemas import EVENT_SOURCE_TRIGGER, TABLE_COLUMNS


class ForeignKey(NamedTuple):
    """A column that references the first (id) column of ``target`` in rows matching ``where``."""

    table: str
    column: str
    target: str
    where: str = "true"


FOREIGN_KEYS = (
    ForeignKey("host_interfaces", "hostid", "fleet_hosts"),
    ForeignKey("host_tags", "hostid", "fleet_hosts"),
    ForeignKey("host_links", "hostid", "fleet_hosts"),
    ForeignKey("host_links", "templateid", "fleet_hosts"),
    ForeignKey("host_items", "hostid", "fleet_hosts"),
    ForeignKey("host_links", "groupid", "host_groups"),
    ForeignKey("trigger_functions", "itemid", "host_items"),
    ForeignKey("history_float", "itemid", "host_items"),
    ForeignKey("history_uint", "itemid", "host_items"),
    ForeignKey("item_discovery", "itemid", "host_items"),
    ForeignKey("item_discovery", "parent_itemid", "host_items"),
    ForeignKey("trigger_functions", "triggerid", "alert_triggers"),
    ForeignKey(
        "alert_problems",
        "objectid",
        "alert_triggers",
        f"source = {EVENT_SOURCE_TRIGGER}",
    ),
    ForeignKey(
        "alert_events",
        "objectid",
        "alert_triggers",
        f"source = {EVENT_SOURCE_TRIGGER} AND object = {EVENT_SOURCE_TRIGGER}",
    ),
)


def find_foreign_key_violations(source: Source) -> DataFrame:
    """Count orphaned rows per table, column and ``missing_id``.

    Rows are pre-aggregated by id before the shuffle, so a hot key yields one row per task. Each
    referenced table is joined once. Null foreign keys are ignored.
    """
    tables = {name: source.table(name) for name in TABLE_COLUMNS}

    def count_references(fk: ForeignKey) -> DataFrame:
        rows = tables[fk.table].filter(fk.where).dropna(subset=fk.column)
        counts = rows.groupBy(col(fk.column).alias("missing_id")).count()
        labels = {"table_name": lit(fk.table), "column_name": lit(fk.column)}
        return counts.withColumns(labels)

    def find_missing_ids(target: str) -> DataFrame:
        references = audit.union_all(
            count_references(fk) for fk in FOREIGN_KEYS if fk.target == target
        )
        existing_ids = tables[target].select(
            col(tables[target].columns[0]).alias("missing_id")
        )
        return references.join(existing_ids, "missing_id", "left_anti")

    violations = audit.union_all(
        map(find_missing_ids, sorted({fk.target for fk in FOREIGN_KEYS}))
    )
    return violations.selectExpr(
        "table_name", "column_name", "missing_id", "count AS row_count"
    )


def diagnose_metric_coverage(source: Source, since: int) -> DataFrame:
    """Report metric coverage per real host and kind, with the first failed check as ``finding``.

    The counts form a funnel: all items of the kind, enabled items, their history rows after
    ``since``, and the samples that a collection run would store.
    """
    items = source.items.select(
        "itemid",
        "hostid",
        metric_kind("name").alias("tipo"),
        F.expr(inventory.IS_ENABLED).alias("enabled"),
    ).dropna(subset="tipo")
    sample_counts = _count_received_samples(source, items.filter("enabled"), since)
    count_exprs = {
        "item_count": count("*"),
        "enabled_items": count_if("enabled"),
        "source_rows": F.sum(when(col("enabled"), col("rows"))),
        "samples": F.sum(when(col("enabled"), col("samples"))),
    }
    totals = (
        items.join(sample_counts, "itemid", "left")
        .groupBy("hostid", "tipo")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    monitored_hosts = inventory.get_monitored_hosts(source).select(
        "hostid", lit(True).alias("addressed")
    )
    finding = (
        when(isnull("addressed"), "no_address")
        .when(col("item_count") == 0, "no_item")
        .when(col("enabled_items") == 0, "no_enabled_item")
        .when(col("samples") == 0, "no_usable_data")
        .otherwise("ok")
    )
    return (
        inventory.get_real_hosts(source)
        .join(monitored_hosts, "hostid", "left")
        .withColumn("tipo", explode(lit(list(KIND_KEYWORDS))))
        .join(totals, ["hostid", "tipo"], "left")
        .withColumn("samples", when(col("addressed"), col("samples")))
        .fillna(0, list(count_exprs))
        .select("hostid", "tipo", "host", *count_exprs, finding.alias("finding"))
    )


def _count_received_samples(source: Source, items: DataFrame, since: int) -> DataFrame:
    """Count history ``rows`` and distinct usable ``samples`` for a superset of ``items``."""
    history = source.history_float.select(
        "itemid", "clock", is_finite("value").alias("usable")
    )
    history = history.union(
        source.history_uint.select("itemid", "clock", isnotnull("value"))
    )
    return (
        prefilter_by_keys(samples.after(history, since), items, "itemid")
        .groupBy("itemid", "clock")
        .agg(count("*").alias("rows"), bool_or("usable").alias("usable"))
        .groupBy("itemid")
        .agg(F.sum("rows").alias("rows"), count_if("usable").alias("samples"))
    )
