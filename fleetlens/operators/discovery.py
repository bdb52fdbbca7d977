"""Resolve discovered items to the prototype and discovery rule that created them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from fleetlens.operators.inventory import null_to_empty
from fleetlens.operators.joins import prepare_for_skew_join
from fleetlens.sources.schemas import (
    FLAG_DISCOVERED,
    FLAG_DISCOVERY_RULE,
    FLAG_PROTOTYPE,
)


def resolve_discovered_items(
    items: DataFrame, links: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Return each discovered item with the id and name of its host, prototype and discovery rule.

    ``links`` maps ``itemid`` to ``parent_itemid``. A parent is valid only if it exists and has the
    expected flags. The valid parent with the lowest id is used; without one, id and name are null.
    """

    def resolve_parents(flags: int, child_col: str, prefix: str) -> DataFrame:
        candidates = items.filter(col("flags") == flags).selectExpr(
            "itemid AS parent_itemid", "name"
        )
        min_parent = F.min(struct("parent_itemid", "name")).alias("lowest")
        parents = (
            links.join(candidates, "parent_itemid").groupBy("itemid").agg(min_parent)
        )
        return parents.select("itemid", "lowest.*").toDF(
            child_col, f"{prefix}_itemid", f"{prefix}_name"
        )

    rules = prepare_for_skew_join(
        resolve_parents(FLAG_DISCOVERY_RULE, "prototype_itemid", "rule")
    )
    return (
        items.filter(col("flags") == FLAG_DISCOVERED)
        .select(
            "itemid", "hostid", "name", "key_", "value_type", null_to_empty("units")
        )
        .withColumn("owner_hostid", col("hostid"))
        .join(hosts.selectExpr("hostid", "host AS owner_host"), "hostid", "left")
        .join(resolve_parents(FLAG_PROTOTYPE, "itemid", "prototype"), "itemid", "left")
        .join(rules, "prototype_itemid", "left")
    )
