"""Graph traversals of arbitrary depth: template inheritance, host clusters and distances.

No step enumerates all pairs of hosts that share a trigger. Each iteration is materialized to shared
storage, which truncates lineage and limits recomputation after executor loss to one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from fleetlens.operators.components import find_connected_components
from fleetlens.operators.joins import prepare_for_skew_join
from fleetlens.session import materialize, create_work_dir


def resolve_inherited_templates(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """Return every template reachable from each host, with the shortest path length as ``depth``.

    The transitive closure is computed once over the small template graph, then joined to the hosts.
    Each iteration doubles the depth covered. Keeping only shortest paths ensures termination even
    if the graph has cycles.
    """
    templates = links.select(col("templateid").alias("hostid")).distinct()
    direct_links = links.select("hostid", "templateid", lit(1).alias("depth"))
    paths = materialize(
        _keep_shortest_paths(direct_links.join(templates, "hostid", "left_semi"))
    )
    covered_depth = 1
    while not (longest_paths := paths.filter(col("depth") == covered_depth)).isEmpty():
        paths = materialize(
            _keep_shortest_paths(paths.unionByName(_extend_paths(longest_paths, paths)))
        )
        covered_depth *= 2
    host_links = direct_links.join(hosts, "hostid", "left_semi")
    return _keep_shortest_paths(
        host_links.unionByName(_extend_paths(host_links, paths))
    )


def _extend_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    extensions = suffixes.toDF("templateid", "reached", "further")
    return prefixes.join(extensions, "templateid").select(
        "hostid",
        col("reached").alias("templateid"),
        (col("depth") + col("further")).alias("depth"),
    )


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return (
        paths.filter(col("hostid") != col("templateid"))
        .groupBy("hostid", "templateid")
        .agg(F.min("depth").alias("depth"))
    )


def _get_shared_trigger_hosts(trigger_hosts: DataFrame) -> DataFrame:
    """Return the hosts of each multi-host trigger, with their lowest ``hostid`` as ``anchor``."""
    trigger_stats = trigger_hosts.groupBy("triggerid").agg(
        F.min("hostid").alias("anchor"), F.count("*").alias("hosts")
    )
    return trigger_hosts.join(trigger_stats.filter(col("hosts") > 1), "triggerid").drop(
        "hosts"
    )


def find_host_clusters(hosts: DataFrame, trigger_hosts: DataFrame) -> DataFrame:
    """Find connected components of hosts sharing triggers, labeled by their lowest ``hostid``."""
    roots = find_connected_components(
        _get_shared_trigger_hosts(trigger_hosts).select("hostid", "anchor")
    )
    sizes = roots.groupBy(col("root").alias("cluster_id")).agg(
        F.count("*").alias("others")
    )
    return (
        hosts.join(roots.withColumnRenamed("node", "hostid"), "hostid", "left")
        .select("hostid", coalesce("root", "hostid").alias("cluster_id"))
        .join(prepare_for_skew_join(sizes), "cluster_id", "left")
        .select(
            "hostid", "cluster_id", (zeroifnull("others") + 1).alias("cluster_size")
        )
    )


def compute_host_distances(origins: DataFrame, trigger_hosts: DataFrame) -> DataFrame:
    """Return the nearest origin and hop count for each host reachable through shared triggers.

    Runs a multi-source breadth-first search from hosts to their triggers to those triggers' hosts.
    Each iteration writes only newly visited hosts. The graph is undirected, so checking the last
    two frontiers is enough to exclude hosts already visited.
    """
    spark = origins.sparkSession
    edges = materialize(
        _get_shared_trigger_hosts(trigger_hosts).select("hostid", "triggerid")
    )
    work_dir = create_work_dir(spark)
    min_origin = F.min("origin_hostid").alias("origin_hostid")
    next_frontier = origins.select(
        "hostid", col("hostid").alias("origin_hostid")
    ).distinct()
    reader = spark.read.schema(next_frontier.schema)
    prev_frontier = next_frontier.limit(0)
    for hops in count():
        next_frontier.write.parquet(f"{work_dir}/hops={hops}")
        frontier = reader.parquet(f"{work_dir}/hops={hops}")
        if frontier.isEmpty():
            return reader.parquet(work_dir).select("hostid", "hops", "origin_hostid")
        triggers = frontier.join(edges, "hostid").groupBy("triggerid").agg(min_origin)
        neighbors = (
            edges.join(prepare_for_skew_join(triggers), "triggerid")
            .groupBy("hostid")
            .agg(min_origin)
        )
        next_frontier = neighbors.join(
            frontier.union(prev_frontier), "hostid", "left_anti"
        )
        prev_frontier = frontier
