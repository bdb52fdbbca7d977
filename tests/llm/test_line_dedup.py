"""Tests that line deduplication matches a brute-force comparison against all earlier lines."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from fleetlens.llm import line_dedup, queries
from fleetlens.llm.corpus import read_documents
from fleetlens.llm.line_dedup import drop_duplicate_lines
from fleetlens.session import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    mutate_words,
    generate_words,
    add_conflicting_columns,
)
from tests.plans import get_plan_text


def reference_line_dedup(
    texts: dict[int, str | None], threshold: str = "0.8"
) -> list[tuple]:
    """Return each document's ID, remaining text and removed line count, with no candidate pruning."""
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    inverted_index = defaultdict(list)
    sizes = []
    rows = []
    for doc_id, text in sorted(texts.items()):
        retained_lines = []
        lines = (text or "").split("\n")
        for line in lines:
            words = set(re.findall("[^ \t\r]+", line))
            overlaps = np.zeros(len(sizes), int)
            for word in words:
                overlaps[inverted_index[word]] += 1
                inverted_index[word].append(len(sizes))
            unions = np.array(sizes, int) + len(words) - overlaps
            if not words or not (overlaps * denominator >= unions * numerator).any():
                retained_lines.append(line)
            sizes.append(len(words))
        rows.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines) - len(retained_lines),
            )
        )
    return rows


@pytest.mark.parametrize(
    ("threshold", "block_lines"), [("0.8", 4096), ("0.8", 8), ("0.5", 64)]
)
def test_matches_reference_across_line_lengths(spark, threshold, block_lines):
    rng = random.Random(block_lines)
    lines = [generate_words(rng, rng.randint(1, 9), vocabulary=12) for _ in range(150)]
    for size in (5, 10, 30, 70, 90, 150, 200, 900):
        original = generate_words(rng, size)
        lines += [
            mutate_words(rng, original, rng.randrange(size // 5 + 1)) for _ in range(30)
        ]
    rng.shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[i : i + 3])) for i in range(0, len(lines), 3)
    ]
    texts += [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " more"]
    result = drop_duplicate_lines(
        documents(spark, texts), float(threshold), block_lines=block_lines
    )
    assert collect_sorted_rows(result) == reference_line_dedup(
        dict(enumerate(texts)), threshold
    )


@pytest.mark.parametrize("threshold", ["0.8", "0.3"])
def test_splitting_skewed_buckets_by_second_token_preserves_matches(
    spark, monkeypatch, threshold
):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(24)]
    texts = [" ".join(rng.sample(words, rng.randint(1, 11))) for _ in range(600)]
    texts += [f"{prefix} {prefix}{n} x" for prefix in "ab" for n in range(9)] + [
        "a",
        "b x",
    ]
    monkeypatch.setattr(line_dedup, "HAND_LINES", 0.01)
    result = drop_duplicate_lines(
        documents(spark, texts), float(threshold), block_lines=2
    )
    assert collect_sorted_rows(result) == reference_line_dedup(
        dict(enumerate(texts)), threshold
    )


def test_prunes_most_candidate_pairs_with_small_vocabulary(spark, monkeypatch):
    def spy_in_blocks(members_df, load):
        group_sizes.extend(
            row["count"] for row in members_df.groupBy("anchor").count().collect()
        )
        return in_blocks(members_df, load)

    rng = random.Random(5)
    words = [f"w{n}" for n in range(100)]
    lines = [rng.sample(words, 12) for _ in range(80_000)]
    lines += [line[1:] for line in lines[:50]]
    texts = [
        "\n".join(map(" ".join, lines[i : i + 50])) for i in range(0, len(lines), 50)
    ]
    in_blocks, group_sizes = line_dedup.in_blocks, []
    monkeypatch.setattr(line_dedup, "in_blocks", spy_in_blocks)
    modified_df = drop_duplicate_lines(documents(spark, texts)).where(
        "n_removed_lines > 0"
    )
    assert collect_sorted_rows(modified_df) == [(len(texts) - 1, "", 50)]
    assert sum(size * (size - 1) // 2 for size in group_sizes) < 1_000_000


def test_assigns_each_near_duplicate_to_about_one_tile(spark, monkeypatch):
    def spy_in_tiles(members_df, load):
        tiled_df = in_tiles(members_df, load)
        row_counts.append(tiled_df.count())
        return tiled_df

    in_tiles, row_counts = line_dedup.in_tiles, []
    monkeypatch.setattr(line_dedup, "in_tiles", spy_in_tiles)
    common_prefix = " ".join(f"w{n}" for n in range(20))
    docs = documents(spark, [f"{common_prefix} own{n}" for n in range(8000)])
    result = drop_duplicate_lines(docs, block_lines=200)
    assert collect_sorted_rows(result.where("n_removed_lines = 0"), "doc_id") == [(0,)]
    # With 40 blocks, one tile per block pair would produce 320,000 rows.
    assert 8000 <= sum(row_counts) < 10_000


def test_removes_expected_lines_in_known_cases(spark):
    cases = [
        (None, "a b c d e", "a b c d e", 0),
        (1, "d c\tb a a\r\n\nA B C\n \nf g h i", "\nA B C\n \nf g h i", 1),
        (2, "f g h i j\nf g h i j k\nf g h", "f g h", 2),
        (3, "a b c", "", 1),
        (4, "same row\nsame row", "same row", 1),
        (4, "same row\nsame row", "same row", 1),
        (5, None, None, 0),
    ]
    ids, texts, *_ = zip(*cases)
    docs = add_conflicting_columns(
        documents(spark, texts, ids, n_chars=["stale"] * len(cases))
    )
    result = drop_duplicate_lines(docs, ignore_case=True)
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_removed_lines", "n_chars"
    ) == [
        (
            doc_id,
            expected_text,
            n_removed,
            None if expected_text is None else len(expected_text),
        )
        for doc_id, _, expected_text, n_removed in cases
    ]
    assert_conflicting_columns_preserved(result, "n_removed_lines")


def test_shared_line_is_kept_once_across_duplicate_doc_ids(spark):
    result = drop_duplicate_lines(
        documents(spark, ["common\nleft", "common\nright"], [7, 7])
    )
    line_counts = Counter(
        line for row in result.collect() for line in row.text.split("\n")
    )
    assert line_counts == {"common": 1, "left": 1, "right": 1}


def test_matches_reference_with_few_rarity_slots_and_preserves_session_state(spark):
    def get_session_state() -> tuple:
        return spark.conf.getAll, spark.sparkContext._jsc.getPersistentRDDs().size()

    texts = ["a b c d e\nf g", "a b c d\ng f\nh", "a b c"]
    initial_state = get_session_state()
    result = drop_duplicate_lines(documents(spark, texts), rarity_slots=3)
    assert collect_sorted_rows(result) == reference_line_dedup(dict(enumerate(texts)))
    assert get_session_state() == initial_state


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(documents(spark, [])).collect() == []


def test_corpus_plan_avoids_python_udfs_and_reuses_prefix_shuffle(
    spark, generated, settings, monkeypatch
):
    plans = []

    def spy_materialize(df):
        df.collect()
        plans.append(get_plan_text(df, "simple"))
        return materialize(df)

    monkeypatch.setattr(line_dedup, "materialize", spy_materialize)
    corpus_dir = str(generated / "sf0.001")
    texts = dict(read_documents(spark, corpus_dir).select("doc_id", "text").collect())
    with settings({"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        result = spy_materialize(queries.deduplicated_lines(spark, corpus_dir))
    assert collect_sorted_rows(result) == reference_line_dedup(texts)
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))
    assert re.search(
        r"ReusedExchange .*previous#.*hashpartitioning\(bucket#", "".join(plans)
    )
