"""Views of the fleet inventory: hosts, addresses, tags, groups, templates, items and triggers.

A *real* host is a plain machine, active or not, as opposed to a template, relay or prototype.
A *monitored* host is a real host that has a main interface with an address.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    lit,
    map_from_entries,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from fleetlens.functions.kinds import contains_any_keyword
from fleetlens.operators.joins import with_join_hint
from fleetlens.sources import Source
from fleetlens.sources.schemas import ACTIVE, ENABLED, INACTIVE, FLAG_PLAIN

# A page of group members covers 2 ** 16 consecutive host ids.
MEMBER_PAGE_BITS = 16

IS_REAL_HOST = f"flags = {FLAG_PLAIN} AND status IN ({ACTIVE}, {INACTIVE})"
IS_ENABLED = f"flags = {FLAG_PLAIN} AND status = {ENABLED}"
# Avoid `ip <> ''`: the predicate would be pushed down, and some databases ignore trailing spaces.
HAS_ADDRESS = "length(ip) > 0"


def null_to_empty(column: str, alias: str | None = None) -> Column:
    """Replace nulls in a string column with the empty string."""
    return expr(f"coalesce({column}, '') AS {alias or column}")


def _get_main_interfaces(source: Source) -> DataFrame:
    return source.interfaces.filter(f"main = 1 AND {HAS_ADDRESS}")


def get_real_hosts(source: Source) -> DataFrame:
    """Return plain hosts that are active or inactive, with or without an address."""
    return source.hosts.filter(IS_REAL_HOST)


def get_monitored_hosts(source: Source) -> DataFrame:
    """Return one row per real host that has a main interface with an address."""
    return get_real_hosts(source).join(
        _get_main_interfaces(source), "hostid", "left_semi"
    )


def get_active_hosts(source: Source) -> DataFrame:
    """Return the active monitored hosts."""
    return get_monitored_hosts(source).filter(col("status") == ACTIVE)


def get_host_addresses(source: Source, highest_only: bool = False) -> DataFrame:
    """Return one row per monitored host and main interface with an address.

    If ``highest_only`` is set, keep only the row with the highest ``interfaceid`` for each host.
    """
    addresses = _get_main_interfaces(source)
    if highest_only:
        max_interface = expr("max(struct(interfaceid, ip, dns, port)) AS highest")
        addresses = (
            addresses.groupBy("hostid").agg(max_interface).select("hostid", "highest.*")
        )
    return (
        get_real_hosts(source)
        .join(addresses, "hostid")
        .select(
            "interfaceid",
            "hostid",
            "host",
            "name",
            "status",
            "ip",
            null_to_empty("dns"),
            null_to_empty("port", "porta"),
            when(col("status") == ACTIVE, "ativo")
            .otherwise("inativo")
            .alias("status_txt"),
        )
    )


def count_hosts_by_status(source: Source) -> DataFrame:
    """Return a single row with the counts of active and inactive real hosts."""
    return get_real_hosts(source).agg(
        count_if(col("status") == ACTIVE).alias("ativos"),
        count_if(col("status") == INACTIVE).alias("inativos"),
    )


def filter_to_real_hosts(source: Source, rows: DataFrame) -> DataFrame:
    """Keep the ``rows`` whose ``hostid`` references a real host."""
    return rows.join(get_real_hosts(source), "hostid", "left_semi").select(
        *rows.columns
    )


def interfaces(source: Source) -> DataFrame:
    """Return all interfaces, replacing a null ``ip``, ``dns`` or ``port`` with the empty string."""
    return source.interfaces.withColumns(
        {name: null_to_empty(name) for name in ("ip", "dns", "port")}
    )


def _get_host_tags(source: Source, hosts: DataFrame) -> DataFrame:
    return hosts.select("hostid", "host").join(source.tags, "hostid")


def get_active_host_tags(source: Source) -> DataFrame:
    """Return the tags of active real hosts."""
    return _get_host_tags(
        source, get_real_hosts(source).filter(col("status") == ACTIVE)
    )


def get_addressable_host_tags(source: Source) -> DataFrame:
    """Return the tags of active hosts, and of inactive hosts with an address on any interface."""
    hosts = get_real_hosts(source)
    inactive_with_address = hosts.filter(col("status") == INACTIVE).join(
        source.interfaces.filter(HAS_ADDRESS), "hostid", "left_semi"
    )
    return _get_host_tags(
        source, hosts.filter(col("status") == ACTIVE).unionByName(inactive_with_address)
    )


def to_tag_pairs(tags: DataFrame) -> DataFrame:
    """Convert tag rows to the graph schema: ``hostid``, ``chave`` and a non-null ``valor``."""
    return tags.select(
        "hostid", col("tag").alias("chave"), null_to_empty("value", "valor")
    )


def build_tag_maps(source: Source) -> DataFrame:
    """Build a ``tags`` map per tagged host, keeping the maximum non-null value for each key."""
    return (
        source.tags.filter(col("value").isNotNull())
        .groupBy("hostid", "tag")
        .agg(F.max("value").alias("value"))
        .groupBy("hostid")
        .agg(sort_array(collect_list(struct("tag", "value"))).alias("entries"))
        .select("hostid", map_from_entries("entries").alias("tags"))
    )


def get_plain_groups(source: Source) -> DataFrame:
    """Return manually created groups, excluding those created by discovery."""
    return source.groups.filter(col("flags") == FLAG_PLAIN).select("groupid", "name")


def get_group_memberships(source: Source) -> DataFrame:
    """Return ``hostid`` and ``groupid`` for every group link, including duplicates and orphans."""
    return source.links.filter(col("groupid").isNotNull()).select("hostid", "groupid")


def paginate_group_members(source: Source) -> DataFrame:
    """Split each group's sorted member ids into pages of bounded size."""
    return (
        get_group_memberships(source)
        .groupBy("groupid", shiftright("hostid", MEMBER_PAGE_BITS).alias("page"))
        .agg(sort_array(collect_set("hostid")).alias("ids"))
        .select(
            "groupid",
            "page",
            array_join(col("ids").cast("array<string>"), ",").alias("host_ids"),
            size("ids").cast("bigint").alias("members"),
        )
    )


def aggregate_group_members(source: Source) -> DataFrame:
    """Return every group with its member ids as a comma-separated string.

    Pages are sorted in parallel and only concatenated per group, but row size still grows with
    the group. Jobs use ``get_group_memberships``; very large fleets should list members with
    ``paginate_group_members``.
    """
    pages = sort_array(collect_list(struct("page", "host_ids")))
    group_members = (
        paginate_group_members(source)
        .groupBy("groupid")
        .agg(
            array_join(pages["host_ids"], ",").alias("host_ids"),
            F.sum("members").alias("members"),
        )
    )
    return source.groups.join(group_members, "groupid", "left").select(
        "groupid",
        "name",
        null_to_empty("host_ids"),
        coalesce("members", lit(0)).alias("members"),
    )


def get_template_names(source: Source) -> DataFrame:
    """Return ``templateid`` and ``nome`` for all host rows, as any can be linked as a template."""
    return source.hosts.select(
        col("hostid").alias("templateid"), col("host").alias("nome")
    )


def get_template_links(source: Source) -> DataFrame:
    """Return ``hostid`` and ``templateid`` for every direct link to an existing template."""
    return source.links.join(
        get_template_names(source), "templateid", "left_semi"
    ).select("hostid", "templateid")


def enabled_items(source: Source) -> DataFrame:
    """Return plain, enabled items of any host, replacing null units with the empty string."""
    return source.items.filter(IS_ENABLED).selectExpr(
        "itemid",
        "hostid",
        "name",
        "key_",
        "value_type",
        "coalesce(units, '') AS units",
        "status",
    )


def search_items(source: Source, keyword: str) -> DataFrame:
    """Return enabled items, plain or not, whose name contains ``keyword`` (case-insensitive)."""
    matches = source.items.filter(
        (col("status") == ENABLED) & contains_any_keyword("name", [keyword])
    )
    return matches.select("itemid", "name", "key_")


def get_enabled_triggers(source: Source) -> DataFrame:
    """Return plain, enabled triggers."""
    return source.triggers.filter(IS_ENABLED).drop("flags")


def map_triggers_to_hosts(source: Source, hosts: DataFrame) -> DataFrame:
    """Return distinct ``(triggerid, hostid)`` pairs for enabled triggers on items of ``hosts``."""
    hosts = hosts.select("hostid")
    enabled_triggers = get_enabled_triggers(source).select("triggerid")
    item_hosts = source.items.select("itemid", "hostid").join(
        with_join_hint(hosts), "hostid", "left_semi"
    )
    return (
        source.functions.join(
            with_join_hint(enabled_triggers), "triggerid", "left_semi"
        )
        .join(with_join_hint(item_hosts), "itemid")
        .select("triggerid", "hostid")
        .distinct()
    )


def get_monitored_trigger_hosts(source: Source) -> DataFrame:
    """Map enabled triggers to their monitored hosts."""
    return map_triggers_to_hosts(source, get_monitored_hosts(source))
