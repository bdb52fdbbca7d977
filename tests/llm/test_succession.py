"""Test that each document is paired with the next document in sort order."""

import random

import pytest

from fleetlens.llm import queries
from fleetlens.llm.fingerprints import (
    fingerprint,
    with_similarity_to_next,
    with_similarity_scores,
)
from fleetlens.llm.succession import with_next_value
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    add_conflicting_columns,
)
from tests.plans import get_plan_text


@pytest.mark.parametrize("count", [0, 1, 2, 200])
def test_next_value_follows_sort_order_and_wraps_around(spark, count):
    rng = random.Random(count)
    texts = (EDGE_CASE_TEXTS + [f"text {n}" for n in range(count)])[:count]
    ids = [rng.choice([-(2**62), 0, 2**62]) + n for n in rng.sample(range(999), count)]
    ordered = sorted(zip(ids, texts))
    expected = [
        (*row, next_text)
        for row, (_, next_text) in zip(ordered, ordered[1:] + ordered[:1])
    ]
    assert (
        collect_sorted_rows(
            with_next_value(documents(spark, texts, ids), "text", "after")
        )
        == expected
    )


def test_preserves_null_ids_ties_duplicates_and_other_columns(spark):
    docs = add_conflicting_columns(
        documents(spark, ["c", "b", "a", "c"], [5, 5, None, 5])
    )
    paired_df = with_next_value(docs, "text", "line")
    expected = [(None, "a", "b"), (5, "b", "c"), (5, "c", "a"), (5, "c", "c")]
    assert collect_sorted_rows(paired_df, "doc_id", "text", "line") == expected
    assert_conflicting_columns_preserved(paired_df, "line")


def test_similarity_is_high_for_revision_and_low_for_unrelated_text(spark):
    rng = random.Random(2)
    text, unrelated_text = (" ".join(generate_words(rng, 500, 10**6)) for _ in range(2))
    texts = [text, text + " and a postscript", unrelated_text, None, ""]
    next_texts = texts[1:] + texts[:1]
    columns = "doc_id", "fingerprint", "next_fingerprint", "near_next"
    rows = collect_sorted_rows(
        with_similarity_to_next(documents(spark, texts)), *columns
    )
    assert [row[2] for row in rows] == [
        fingerprint((next_text or "").encode()) for next_text in next_texts
    ]
    revised, unrelated, to_empty, both_empty, from_empty = (row[3] for row in rows)
    assert (
        both_empty
        == 1
        > revised
        > 0.9
        > 0.25
        > unrelated
        >= to_empty
        == from_empty
        == 0
    )
    pairwise_df = with_similarity_scores(
        documents(spark, texts, after=next_texts), next="after"
    )
    assert collect_sorted_rows(pairwise_df, *columns) == rows


def test_job_scores_every_document_without_single_partition_shuffle(
    spark, corpus, corpus_rows
):
    result = queries.neighbour_likeness(spark, corpus)
    assert "SinglePartition" not in get_plan_text(result)
    scores = [row.near_next for row in result.collect()]
    assert len(scores) == len(corpus_rows) and 0 <= min(scores) <= max(scores) <= 1
