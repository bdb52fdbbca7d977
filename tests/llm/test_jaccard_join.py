"""Tests that the similarity join finds the same links and clusters as an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm import jaccard_join, queries
from fleetlens.llm.jaccard_join import drop_near_duplicates, with_similarity_clusters
from fleetlens.llm.minhash import SimilarityConfig
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    mutate_words,
    generate_words,
    add_conflicting_columns,
)


def reference_jaccard_clusters(
    texts: dict[int, str | None],
) -> list[tuple[int, int, int]]:
    """Return each document's ID, cluster ID and link count by comparing all pairs."""
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").lower().encode().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        }
    clusters, link_counts = {doc_id: doc_id for doc_id in texts}, dict.fromkeys(
        texts, 0
    )
    for (a, first), (b, second) in combinations(shingle_sets.items(), 2):
        total_size = len(first) + len(second)
        if (
            9 * min(len(first), len(second)) >= 4 * total_size
            and 9 * len(first & second) >= 4 * total_size
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted((clusters[a], clusters[b]))
            if low != high:
                clusters = {
                    n: low if label == high else label for n, label in clusters.items()
                }
    return sorted((doc_id, clusters[doc_id], link_counts[doc_id]) for doc_id in texts)


def make_numbered_text(start, stop):
    return " ".join(f"x{n}" for n in range(start, stop))


@pytest.mark.parametrize("block_texts", [512, 7])
def test_clusters_match_reference_for_groups_chains_and_shared_passages(
    spark, block_texts
):
    rng = random.Random(1)
    original = generate_words(rng, 200)
    passage = generate_words(rng, 60)
    texts = [" ".join(mutate_words(rng, original, rng.randrange(6))) for _ in range(60)]
    texts += [" ".join(original).upper()] * 25
    texts += [
        " ".join(passage + generate_words(rng, rng.randrange(40))) for _ in range(40)
    ]
    texts += [make_numbered_text(8 * step, 8 * step + 100) for step in range(20)]
    texts += [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " more",
        "A",
        "two words",
        "two  Words",
        "words two",
    ]
    rng.shuffle(texts)
    result = with_similarity_clusters(documents(spark, texts), block_texts=block_texts)
    assert collect_sorted_rows(
        result, "doc_id", "class_id", "n_links"
    ) == reference_jaccard_clusters(dict(enumerate(texts)))


def test_threshold_is_inclusive_and_edge_case_rows_preserve_columns(spark):
    # The first text has 100 shingles; the next two are subsets with 80 and 79 of them.
    texts = [
        make_numbered_text(0, 104),
        make_numbered_text(0, 84),
        make_numbered_text(21, 104),
        "twice",
        "twice",
        "no id",
    ]
    docs = add_conflicting_columns(
        documents(spark, [*texts, texts[0]], [1, 2, 3, 4, 4, None, None])
    )
    result = with_similarity_clusters(docs)
    assert collect_sorted_rows(result, "doc_id", "class_id", "n_links") == [
        (None, None, 0),
        (None, 1, 2),
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 0),
        (4, 4, 1),
        (4, 4, 1),
    ]
    assert_conflicting_columns_preserved(result, "class_id", "n_links")
    deduplicated_df = drop_near_duplicates(docs)
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(None,), (1,), (3,), (4,)]
    assert deduplicated_df.dtypes == docs.dtypes


def test_empty_input_returns_no_clusters(spark):
    assert with_similarity_clusters(documents(spark, [])).collect() == []


def test_posteriors_match_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    for matches, posterior in enumerate(SimilarityConfig().posteriors(32)):
        density = grid**matches * (1 - grid) ** (32 - matches)
        assert posterior == pytest.approx(
            density[grid >= 0.8].sum() / density.sum(), rel=1e-3
        )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    config = SimilarityConfig()
    for start in range(0, 100_000, 500):
        texts = [
            make_numbered_text(start, start + size + 4) for size in (100, 80, 45, 10)
        ]
        signatures = config.signatures(config.shingles(pa.array(texts)))
        assert config.plausible(signatures, 0, np.array([1, 2, 3])).tolist() == [1]
        buckets = config.buckets(signatures)
        assert (buckets[0] == buckets[1]).any()


def test_corpus_clusters_match_reference(spark, corpus, corpus_rows):
    expected = reference_jaccard_clusters(
        {doc_id: row["text"] for doc_id, row in corpus_rows.items()}
    )
    assert collect_sorted_rows(queries.similar_documents(spark, corpus)) == expected


def test_dedup_keeps_first_document_of_chained_and_sparse_clusters(spark):
    rng, texts = random.Random(11), []
    for _ in range(3):
        words = original = generate_words(rng, 200)
        texts += [
            " ".join(mutate_words(rng, original, rng.randrange(1, 8)))
            for _ in range(30)
        ]
        texts += [" ".join(words := mutate_words(rng, words, 3)) for _ in range(15)]
    rng.shuffle(texts)
    docs = documents(spark, texts)
    cluster_ids = collect_sorted_rows(
        with_similarity_clusters(docs).select("class_id").distinct()
    )
    assert 3 < len(cluster_ids) < 60
    assert (
        collect_sorted_rows(drop_near_duplicates(docs, block_texts=4), "doc_id")
        == cluster_ids
    )


def test_dedup_assigns_each_near_duplicate_to_about_one_tile(spark, monkeypatch):
    def spy_link_tiles(tiled_df, config):
        row_counts.append(tiled_df.count())
        return link_tiles(tiled_df, config)

    link_tiles = jaccard_join._link_tiles
    row_counts = []
    rng = random.Random(12)
    monkeypatch.setattr(jaccard_join, "_link_tiles", spy_link_tiles)
    original = generate_words(rng, 300)
    docs = documents(
        spark, [" ".join(mutate_words(rng, original, 1)) for _ in range(2000)]
    )
    assert collect_sorted_rows(
        drop_near_duplicates(docs, block_texts=50), "doc_id"
    ) == [(0,)]
    assert sum(row_counts) < 2100


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_texts_near_consensus_are_pairwise_similar(threshold):
    rng = random.Random(13)
    original = generate_words(rng, 300)
    texts = [" ".join(mutate_words(rng, original, n % 16)) for n in range(320)]
    shingle_sets = jaccard_join.ShingleSets(
        SimilarityConfig().shingles(pa.array(texts))
    )
    near_indices = np.flatnonzero(
        shingle_sets.near_consensus(np.arange(1, 6), threshold)
    )
    assert 30 < len(near_indices) < 300
    assert (
        min(shingle_sets.jaccard(i, near_indices).min() for i in near_indices)
        >= threshold
    )


def test_counts_near_duplicate_links_without_enumerating_pairs(spark, monkeypatch):
    def spy_link_tiles(tiled_df, config):
        row_counts.append(tiled_df.count())
        return link_tiles(tiled_df, config)

    link_tiles = jaccard_join._link_tiles
    row_counts = []
    rng = random.Random(14)
    monkeypatch.setattr(jaccard_join, "_link_tiles", spy_link_tiles)
    original = generate_words(rng, 300)
    edit_counts = [1, 2, 0] * 400 + [4, 5, 6] * 4
    texts = [" ".join(mutate_words(rng, original, n_edits)) for n_edits in edit_counts]
    result = with_similarity_clusters(documents(spark, texts), block_texts=40)
    assert collect_sorted_rows(
        result, "doc_id", "class_id", "n_links"
    ) == reference_jaccard_clusters(dict(enumerate(texts)))
    # With 21 blocks, one tile per block pair would produce 17,000 rows.
    assert sum(row_counts) < 1200
