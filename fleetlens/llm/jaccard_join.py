"""Self-join documents on the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated before any comparison.
2. Texts that match on a MinHash band share an LSH bucket and are compared within a tile.
3. Each tile prunes candidates by their posterior probability of reaching the threshold, then
   verifies the rest on their full shingle sets.
4. Each tile returns a link count per text and a spanning forest, never the individual pairs.

A large group of near-duplicates would need a quadratic number of comparisons. To count links, its
texts are first compared with a consensus shingle set. Those close enough are provably pairwise
similar and form a *core* (a clique), whose link counts follow from its size. Deduplication needs
only the clusters, so matching one central text is sufficient there. All pairs not resolved by these
shortcuts are distributed across tiles of bounded size; none are skipped.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from fleetlens.llm.batches import lengths_to_offsets, with_arrow_columns
from fleetlens.llm.corpus import sanitized_text, join_result_columns
from fleetlens.llm.minhash import SimilarityConfig
from fleetlens.llm.neighbourhoods import (
    TILE_KEY,
    in_blocks,
    in_tiles,
    assign_neighbourhoods,
)
from fleetlens.operators.components import find_connected_components
from fleetlens.operators.joins import prepare_for_skew_join
from fleetlens.session import eager_shuffle_cleanup, materialize

BLOCK_TEXTS = 512
BLOCK_BYTES = 4 << 20

# Maximum number of central texts whose majority vote defines a neighbourhood's consensus shingles.
VOTERS = 5

# Takes the neighbourhood members, the similarity config and the fraction of a block a member uses.
Linker = Callable[[DataFrame, SimilarityConfig, Column], DataFrame]


def with_similarity_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Add ``n_links``, the number of other rows with similar text, and the cluster's ``class_id``.

    A cluster is a connected component of the similarity graph, identified by its lowest
    ``doc_id``; the id is null only if all its ids are null. Repeated rows are linked like any other
    duplicates. Null, empty and blank texts match each other and nothing else.
    ``block_texts`` sets the size of a unit of work and does not affect the result.
    """
    clusters = _cluster_texts(docs, similarity, block_texts, _count_all_links).drop(
        "leads"
    )

    def build_columns(result: Column) -> dict[str, Column]:
        return {"class_id": result["class_id"], "n_links": result["n_links"]}

    return join_result_columns(
        docs, {"digest": _text_digest()}, clusters, build_columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Keep exactly one row per cluster, one with the lowest ``doc_id``, preserving all columns."""
    representatives = _cluster_texts(
        docs, similarity, block_texts, _find_spanning_links
    ).where("leads")
    keys = _text_digest().alias("digest"), _dedup_sort_key().alias("rank")
    return (
        docs.select(*keys, struct("*").alias("row"))
        .groupBy("digest")
        .agg(min_by("row", "rank").alias("row"))
        .join(representatives, "digest", "left_semi")
        .select("row.*")
    )


def _text_digest() -> Column:
    return unhex(sha2(sanitized_text(), 256))


def _dedup_sort_key(*tiebreakers: str) -> Column:
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", *tiebreakers)


def _cluster_texts(
    docs: DataFrame, similarity: SimilarityConfig, block_texts: int, linker: Linker
) -> DataFrame:
    """Return ``digest``, ``class_id``, ``n_links`` and ``leads`` for each distinct text.

    ``leads`` is true for the representative of each cluster.
    """
    load = greatest(lit(1 / block_texts), col("bytes") / BLOCK_BYTES)
    text_lookup = docs.groupBy(_text_digest().alias("digest")).agg(
        any_value(sanitized_text()).alias("text")
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        texts = materialize(_deduplicate_texts(docs, similarity))
        members = materialize(
            _build_neighbourhood_members(texts)
            .join(text_lookup, "digest")
            .drop("digest")
        )
        links = materialize(linker(members, similarity, load))
        roots = find_connected_components(links.select("member", "root")).toDF(
            "member", "root"
        )
        degrees = links.groupBy("member").agg(F.sum("links").alias("links"))
        clustered = materialize(
            texts.join(degrees, "member", "left")
            .join(roots, "member", "left")
            .select(
                "digest",
                "doc_id",
                coalesce("root", "member").alias("root"),
                (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            )
        )
    representatives = clustered.groupBy("root").agg(
        F.min(_dedup_sort_key("digest")).alias("leader")
    )
    return clustered.join(prepare_for_skew_join(representatives), "root").select(
        "digest",
        "n_links",
        col("leader.doc_id").alias("class_id"),
        (col("leader.digest") == col("digest")).alias("leads"),
    )


def _deduplicate_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text, without the text itself.

    The ``member`` ids are nondeterministic, so materialize the result to keep them stable.
    """

    def compute_buckets(texts: pa.Array) -> dict:
        buckets = similarity.buckets(similarity.signatures(similarity.shingles(texts)))
        offsets = lengths_to_offsets([similarity.bands] * len(texts))
        return {"buckets": pa.ListArray.from_arrays(offsets, buckets.ravel())}

    return (
        with_arrow_columns(
            docs.select("doc_id", "text"), {"buckets": "array<long>"}, compute_buckets
        )
        .groupBy(
            _text_digest().alias("digest"),
            octet_length(sanitized_text()).alias("bytes"),
            "buckets",
        )
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .withColumn("member", monotonically_increasing_id())
    )


def _build_neighbourhood_members(texts: DataFrame) -> DataFrame:
    """Return one row per text and neighbourhood.

    ``bands`` is a bitmask of the text's bands there, and ``company`` is their total bucket size.
    """
    return (
        assign_neighbourhoods(
            texts.select("member", posexplode("buckets").alias("band", "bucket"))
        )
        .groupBy("anchor", "member")
        .agg(
            expr("bit_or(shiftleft(1L, band)) AS bands"),
            F.sum("members").alias("company"),
        )
        .join(texts.select("member", "digest", "bytes", "copies"), "member")
    )


def _most_central_member() -> Column:
    """Select the group member with the largest total bucket size."""
    return max_by("member", struct("company", "member"))


def _count_all_links(
    members: DataFrame, similarity: SimilarityConfig, load: Column
) -> DataFrame:
    """Return partial link counts from cores and tiles, which sum to each member's total.

    If a neighbourhood's largest core fills a block, no tiles are generated for its internal pairs.
    """
    cores = materialize(_find_core_members(members, similarity, load))
    members = members.join(cores.selectExpr("member", "root AS core"), "member", "left")
    largest_cores = (
        members.dropna(subset="core")
        .groupBy("anchor", "core")
        .agg(F.sum(load).alias("filled"))
        .where("filled >= 1")
        .groupBy("anchor")
        .agg(max_by("core", "filled").alias("largest"))
    )
    flagged = members.join(materialize(largest_cores), "anchor", "left").withColumns(
        {
            "settled": expr("(core = largest) IS TRUE"),
            "core": coalesce("core", "member"),
        }
    )
    return cores.unionByName(_link_tiles(in_tiles(flagged, load), similarity))


def _find_core_members(
    members: DataFrame, similarity: SimilarityConfig, load: Column
) -> DataFrame:
    """Return one row per core ``member``, with its in-core ``links`` and the lowest id as ``root``.

    Only neighbourhoods that span multiple blocks are searched. The voters are replicated to every
    block, so each block computes the same consensus.
    """

    def filter_near_consensus(block: pa.Table) -> pa.Table:
        shingle_sets = ShingleSets(similarity.shingles(block["text"].combine_chunks()))
        mask = shingle_sets.near_consensus(
            np.flatnonzero(block["votes"]), similarity.threshold
        )
        return block.select(["anchor", "member", "copies"]).filter(mask)

    multi_block = in_blocks(members, load).where("blocks > 1")
    voter_groups = multi_block.groupBy(
        "anchor", pmod(xxhash64("member"), lit(VOTERS)).alias("seat")
    )
    voter_ids = materialize(
        voter_groups.agg(_most_central_member().alias("member")).drop("seat")
    )
    voters = multi_block.join(voter_ids, ["anchor", "member"]).withColumn(
        "votes", lit(True)
    )
    core_members = materialize(
        voters.withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
        .unionByName(multi_block.withColumn("votes", lit(False)))
        .groupBy("anchor", "block")
        .applyInArrow(filter_near_consensus, "anchor long, member long, copies long")
        .groupBy("member", "copies")
        .agg(F.min("anchor").alias("anchor"))
    )
    core_sizes = core_members.groupBy("anchor").agg(
        F.sum("copies").alias("n"), F.min("member").alias("root")
    )
    joined = core_members.join(prepare_for_skew_join(core_sizes), "anchor")
    return joined.selectExpr("member", "n - copies AS links", "root").where("links > 0")


def _find_spanning_links(
    members: DataFrame, similarity: SimilarityConfig, load: Column
) -> DataFrame:
    """Find a subset of links that yields the same clusters as the full similarity graph.

    A neighbourhood's ``hub`` is the text with the largest total bucket size. All other texts are
    compared with it first, leaving only the pairs in which at least one text did not match the hub.
    """
    hubs = materialize(
        members.groupBy("anchor").agg(_most_central_member().alias("hub"))
    )
    members = members.join(hubs, "anchor").withColumn("core", col("member"))
    spokes = members.withColumn("settled", col("member") != col("hub"))
    hub_links = materialize(_link_tiles(in_tiles(spokes, load), similarity))

    matched = hub_links.selectExpr(
        "member", "root AS hub", "true AS matched"
    ).distinct()
    is_resolved = isnotnull("matched") | (col("member") == col("hub"))
    flagged = members.join(matched, ["member", "hub"], "left").withColumn(
        "settled", is_resolved
    )
    return hub_links.union(_link_tiles(in_tiles(flagged, load), similarity))


def _link_tiles(tiled: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def find_links(tile: pa.Table) -> pa.Table:
        return _link_tile(similarity, tile)

    tiles = tiled.select(
        *TILE_KEY, "block", "member", "core", "bands", "copies", "text"
    ).groupBy(*TILE_KEY)
    return tiles.applyInArrow(find_links, "member long, links long, root long")


def _link_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return each linked member of a tile, with its in-tile link count and spanning tree root.

    A pair can occur in several neighbourhoods. To avoid double counting, it is assigned to the one
    containing its first shared bucket, as given by the ``bands`` bitmask. Pairs within the same
    ``core`` are skipped because they are counted with that core.
    """
    tile = tile.sort_by("block")
    blocks, members, cores, bands, copies = (
        tile[name].to_numpy() for name in ("block", "member", "core", "bands", "copies")
    )
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    shingles = similarity.shingles(tile["text"].combine_chunks())
    signatures = similarity.signatures(shingles)
    buckets = similarity.buckets(signatures)
    shingle_sets = ShingleSets(shingles)
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    high_block_start = np.searchsorted(blocks, high_block)
    for i in np.flatnonzero(blocks[:-1] == low_block):
        start = max(i + 1, high_block_start)
        band_matches = buckets[start:] == buckets[i]
        owns_pair = (bands[i] >> band_matches.argmax(axis=1)) & 1
        candidates = start + np.flatnonzero(band_matches.any(axis=1) & (owns_pair == 1))
        candidates = similarity.plausible(
            signatures, i, candidates[cores[candidates] != cores[i]]
        )
        if len(candidates):
            candidates = candidates[
                shingle_sets.jaccard(i, candidates) >= similarity.threshold
            ]
            link_counts[i] += copies[candidates].sum()
            link_counts[candidates] += copies[i]
            merge_mask = np.zeros(len(tile), bool)
            merge_mask[roots[candidates]] = True
            roots[merge_mask[roots]] = roots[i]
    return pa.table(
        {"member": members, "links": link_counts, "root": members[roots]}
    ).filter(link_counts > 0)


class ShingleSets:
    """A tile's shingle sets, encoded as dense ids so intersections can be counted by array lookup."""

    def __init__(self, shingles: list[np.ndarray]):
        distinct = [pd.unique(hashes) for hashes in shingles]
        self._sizes = np.array(list(map(len, distinct)))
        codes, uniques = pd.factorize(np.concatenate(distinct))
        self._sets = np.split(codes, lengths_to_offsets(self._sizes)[1:-1])
        self._marked = np.zeros(len(uniques), bool)

    def jaccard(self, text: int, candidates: np.ndarray) -> np.ndarray:
        """Compute the exact Jaccard similarity of the text at index ``text`` to each candidate."""
        sizes = self._sizes[candidates]
        self._marked[self._sets[text]] = True
        is_shared = self._marked[
            np.concatenate([self._sets[candidate] for candidate in candidates.tolist()])
        ]
        self._marked[self._sets[text]] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return overlap / (self._sizes[text] + sizes - overlap)

    def near_consensus(self, voters: np.ndarray, threshold: float) -> np.ndarray:
        """Flag texts close enough to the ``voters``' consensus that any pair reaches ``threshold``.

        If two sets lack m and m' of the c consensus shingles and have e and e' extra ones, they
        share at least c - m - m'. Their similarity reaches a threshold t if
        (m + t e) + (m' + t e') <= (1 - t) c, so each set is allowed half of that budget.
        """
        voter_shingles = np.concatenate([self._sets[voter] for voter in voters])
        consensus = 2 * np.bincount(voter_shingles, minlength=len(self._marked)) > len(
            voters
        )
        in_consensus = consensus[np.concatenate(self._sets)]
        consensus_size = consensus.sum()
        overlap = np.add.reduceat(
            in_consensus, lengths_to_offsets(self._sizes)[:-1], dtype=np.int64
        )
        return (
            2 * (consensus_size - overlap + threshold * (self._sizes - overlap))
            < (1 - threshold) * consensus_size
        )
