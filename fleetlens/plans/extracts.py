"""Read-only extracts of the source for exploration and downstream tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from fleetlens.functions.clock import DAY, DEFAULT_NOW, WEEK
from fleetlens.functions.kinds import CPU, DISK, KIND_KEYWORDS, MEMORY
from fleetlens.operators import audit, events, inventory, samples
from fleetlens.operators.loads import LATEST_SAMPLE_LOOKBACK
from fleetlens.sources import SourceLike, open_source
from fleetlens.sources.schemas import SOURCE_COLUMNS


def source_scan(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Validate every table against its declared schema, and count each column's rows and nulls."""
    source = open_source(spark, source)
    source.validate()
    profiles = (
        audit.profile_columns(name, source.table(name)) for name in SOURCE_COLUMNS
    )
    return audit.union_all(profiles)


def host_status_counts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count active and inactive plain hosts (``flags = 0``)."""
    return inventory.count_hosts_by_status(open_source(spark, source))


def real_hosts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return active and inactive plain hosts, with or without an address."""
    return inventory.get_real_hosts(open_source(spark, source))


def monitored_hosts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return real hosts with each of their main addresses, ordered by host."""
    return inventory.get_host_addresses(open_source(spark, source)).orderBy(
        "host", "interfaceid"
    )


def interfaces(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return all network interfaces, replacing null strings with empty strings."""
    return inventory.interfaces(open_source(spark, source))


def real_host_interfaces(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the raw interface rows of real hosts."""
    source = open_source(spark, source)
    return inventory.filter_to_real_hosts(source, source.interfaces)


def active_host_tags(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the tags of active hosts, ordered by host and tag."""
    return inventory.get_active_host_tags(open_source(spark, source)).orderBy(
        "host", "tag", "hostid"
    )


def addressable_host_tags(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the tags of active hosts, and of inactive hosts that still have an address."""
    tags = inventory.get_addressable_host_tags(open_source(spark, source))
    return tags.orderBy("host", "tag", "hostid")


def real_host_tags(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the tags of real hosts, both active and inactive."""
    source = open_source(spark, source)
    return inventory.filter_to_real_hosts(source, source.tags)


def plain_groups(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return manually created host groups, excluding auto-discovered ones."""
    return inventory.get_plain_groups(open_source(spark, source))


def group_members(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each host group with its member IDs as a comma-separated string."""
    return inventory.aggregate_group_members(open_source(spark, source))


def group_member_pages(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Split each group's member IDs into bounded pages, for groups too large for one row."""
    source = open_source(spark, source)
    return inventory.paginate_group_members(source).join(
        source.groups, "groupid", "left_semi"
    )


def real_host_groups(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the group memberships of real hosts."""
    source = open_source(spark, source)
    return inventory.filter_to_real_hosts(
        source, inventory.get_group_memberships(source)
    )


def host_templates(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return all direct template links with their template names."""
    source = open_source(spark, source)
    return source.links.join(inventory.get_template_names(source), "templateid").select(
        "hostid", "templateid", col("nome").alias("template_nome")
    )


def enabled_items(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return plain, enabled items across all hosts."""
    return inventory.enabled_items(open_source(spark, source))


def item_search(
    spark: SparkSession, source: SourceLike, word: str = "cpu"
) -> DataFrame:
    """Find enabled items whose name contains ``word``, to preview what a collector would match."""
    return inventory.search_items(open_source(spark, source), word)


def trigger_hosts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return one row per enabled trigger and host whose items it references."""
    source = open_source(spark, source)
    trigger_host_pairs = inventory.map_triggers_to_hosts(source, source.hosts)
    return inventory.get_enabled_triggers(source).join(trigger_host_pairs, "triggerid")


def recent_events(
    spark: SparkSession,
    source: SourceLike,
    now: int = DEFAULT_NOW,
    lookback: int = WEEK,
    limit: int = 2000,
) -> DataFrame:
    """Return the latest ``limit`` trigger events in the lookback window."""
    recent = samples.after(
        events.read_trigger_events(open_source(spark, source)), now - lookback
    )
    return recent.orderBy(desc("clock"), desc("eventid")).limit(limit)


def active_problems(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the listed trigger problems in descending order of severity, then time."""
    problems = events.read_trigger_problems(open_source(spark, source))
    return problems.orderBy(desc("severity"), desc("clock"), desc("eventid"))


def recent_sample_count(
    spark: SparkSession, source: SourceLike, now: int = DEFAULT_NOW, lookback: int = DAY
) -> DataFrame:
    """Count unsigned history rows in the lookback window, as a source freshness check."""
    recent = samples.after(open_source(spark, source).history_uint, now - lookback)
    return recent.agg(count("*").alias("total"))


def _get_latest_samples(readings: DataFrame, now: int) -> DataFrame:
    latest = samples.get_latest_per_item(
        samples.after(readings, now - LATEST_SAMPLE_LOOKBACK)
    )
    return samples.to_sample_nodes(latest).select("itemid", "clock", "value", "tipo")


def latest_float_samples(
    spark: SparkSession, source: SourceLike, now: int = DEFAULT_NOW
) -> DataFrame:
    """Return each item's latest float sample from the last ten minutes."""
    return _get_latest_samples(
        samples.get_float_readings(open_source(spark, source)), now
    )


def latest_uint_samples(
    spark: SparkSession, source: SourceLike, now: int = DEFAULT_NOW
) -> DataFrame:
    """Return each item's latest unsigned sample from the last ten minutes."""
    return _get_latest_samples(
        samples.get_unsigned_readings(open_source(spark, source)), now
    )


def latest_samples(
    spark: SparkSession, source: SourceLike, now: int = DEFAULT_NOW
) -> DataFrame:
    """Return the union of the latest float and latest unsigned samples."""
    source = open_source(spark, source)
    float_samples = latest_float_samples(spark, source, now)
    return float_samples.unionByName(latest_uint_samples(spark, source, now))


def _get_keyword_samples(
    spark: SparkSession, source: SourceLike, kind: str, since: int
) -> DataFrame:
    """Return samples of items matching a kind's keywords, even if another kind takes precedence."""
    metrics = samples.get_host_metrics(
        open_source(spark, source), keywords={kind: KIND_KEYWORDS[kind]}
    )
    return samples.after(metrics, since).select(
        "hostid",
        "host",
        "itemid",
        col("item_name").alias("name"),
        "key_",
        "units",
        "value_type",
        col("valor").alias("value"),
        "clock",
    )


def cpu_samples(
    spark: SparkSession, source: SourceLike, now: int = DEFAULT_NOW, lookback: int = DAY
) -> DataFrame:
    """Return recent samples of monitored items whose name contains a CPU keyword."""
    return _get_keyword_samples(spark, source, CPU, now - lookback)


def memory_samples(
    spark: SparkSession, source: SourceLike, now: int = DEFAULT_NOW, lookback: int = DAY
) -> DataFrame:
    """Return recent samples of monitored items whose name contains a memory keyword."""
    return _get_keyword_samples(spark, source, MEMORY, now - lookback)


def disk_samples(
    spark: SparkSession, source: SourceLike, now: int = DEFAULT_NOW, lookback: int = DAY
) -> DataFrame:
    """Return recent samples of monitored items whose name contains a disk keyword."""
    return _get_keyword_samples(spark, source, DISK, now - lookback)
