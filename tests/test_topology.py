"""Test graph traversals against a pure Python breadth-first search (BFS)."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from fleetlens.operators import topology
from tests.compare import collect_sorted_rows
from tests.fleet import make_df

HOSTS = [*range(-5, 115), 2**62 + 1]


def compute_hop_distances(start, neighbours) -> dict[int, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def generate_shared_triggers(chain_length: int) -> list[list[int]]:
    """Return host IDs per trigger: a chain in random ID order, a large group, pairs and isolated hosts."""
    rng = random.Random(chain_length)
    hosts = rng.sample(HOSTS, len(HOSTS))
    chain = hosts[:chain_length]
    remaining = hosts[chain_length:]
    pairs = [rng.sample(remaining[15:45], 2) for _ in range(14)]
    return [
        *map(list, pairwise(chain)),
        remaining[:20],
        *pairs,
        [remaining[-1]],
        [HOSTS[-1], chain[0]],
    ]


def make_topology_inputs(spark, triggers):
    neighbours = defaultdict(set)
    for hosts in triggers:
        for host in hosts:
            neighbours[host].update(hosts)
    rows = [
        (triggerid, host) for triggerid, hosts in enumerate(triggers) for host in hosts
    ]
    return make_df(spark, rows, triggerid="bigint", hostid="bigint"), neighbours


def ids(spark, hosts):
    return make_df(spark, [(host,) for host in hosts], hostid="bigint")


def test_host_clusters_match_connected_components_with_long_chain(spark):
    trigger_hosts_df, neighbours = make_topology_inputs(
        spark, generate_shared_triggers(70)
    )
    reachable_by_host = {
        host: compute_hop_distances(host, neighbours) for host in HOSTS
    }
    expected = [
        (host, min(cluster), len(cluster))
        for host, cluster in reachable_by_host.items()
    ]
    assert (
        collect_sorted_rows(
            topology.find_host_clusters(ids(spark, HOSTS), trigger_hosts_df)
        )
        == expected
    )


@pytest.mark.parametrize("chain_length", [70, 6])
def test_host_distances_match_bfs(spark, chain_length):
    triggers = generate_shared_triggers(chain_length)
    trigger_hosts_df, neighbours = make_topology_inputs(spark, triggers)
    origins = {
        triggers[0][0],
        triggers[3][1],
        triggers[-2][0],
        *triggers[chain_length - 1][:2],
    }
    distances_by_host = defaultdict(list)
    for origin in origins:
        for host, hops in compute_hop_distances(origin, neighbours).items():
            distances_by_host[host].append((hops, origin))
    distances_df = topology.compute_host_distances(
        ids(spark, origins), trigger_hosts_df
    )
    assert collect_sorted_rows(distances_df) == sorted(
        (host, *min(candidates)) for host, candidates in distances_by_host.items()
    )


def test_host_distances_are_empty_without_origins(spark):
    trigger_hosts_df, _ = make_topology_inputs(spark, generate_shared_triggers(6))
    assert topology.compute_host_distances(ids(spark, []), trigger_hosts_df).isEmpty()


def test_template_inheritance_uses_shortest_path_with_deep_chains_and_cycles(spark):
    links = [
        *pairwise(range(100, 140)),
        (139, 100),
        (105, 120),
        (1, 100),
        (1, 100),
        (2, 130),
    ]
    links += [(131, 2), (3, 3), (4, 1)]
    parents = defaultdict(set)
    for child, parent in links:
        parents[child].add(parent)
    hosts = [1, 2, 3, 4, 5]
    expected = sorted(
        (host, template, depth)
        for host in hosts
        for template, depth in compute_hop_distances(host, parents).items()
        if depth > 0
    )
    links_df = make_df(spark, links, hostid="bigint", templateid="bigint")
    assert (
        collect_sorted_rows(
            topology.resolve_inherited_templates(ids(spark, hosts), links_df)
        )
        == expected
    )
