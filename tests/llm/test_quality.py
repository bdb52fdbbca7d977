"""Tests that quality metrics match a Python reference and verdicts derive from the rule bitmask."""

import re
from collections import Counter

import numpy as np
import pytest

from fleetlens.llm import quality, queries
from tests.compare import collect_sorted_rows
from tests.fleet import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)

BASE_MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_measurements(text: str | None) -> tuple[int, ...]:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def words(count, template="word{}", separator=" "):
    return separator.join(template.format(n) for n in range(count))


def test_edge_case_measurements_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "a a a a", "a b", "c a b", "c", "a b c", "a b c"]
    texts.append("x\n x\nx\r\nx\n \n \n#<")
    result = quality.with_rule_bitmask(
        add_conflicting_columns(documents(spark, texts, [None] * len(texts)))
    )
    rows = result.select("text", *BASE_MEASUREMENTS).collect()
    assert Counter(map(tuple, rows)) == Counter(
        (text, *reference_measurements(text)) for text in texts
    )
    assert_conflicting_columns_preserved(result, "failed", "n_words")


def test_rules_at_threshold_boundaries(spark):
    lines = [words(8, f"line{n}x{{}}") for n in range(10)]
    cases = {
        None: ["too_short"],
        words(49): ["too_short"],
        words(50): [],
        words(25) + " echo" * 25: [],
        words(24) + " echo" * 26: ["repeated_phrases"],
        words(100_001): ["too_long"],
        words(50, "{:a>12}"): [],
        words(50, "{:a>13}"): ["odd_word_length"],
        words(50) + "#" * 5: [],
        words(50) + "#" * 6: ["many_symbols"],
        words(40) + " " + words(10, "{}"): [],
        words(39) + " " + words(11, "{}"): ["few_letters"],
        words(25) + " " + words(25, "WORD{}"): [],
        words(24) + " " + words(26, "WORD{}"): ["shouting"],
        "\n".join([words(20), *lines[:5], *["again", "more", "again", "again"]]): [],
        "\n".join([words(20), *lines[:4], *["again"] * 5]): ["repeated_lines"],
        "\n• ".join(lines): [],
        "• " + "\n• ".join(lines): ["bullet_list"],
        "\n".join(lines).replace("\n", "...\n", 3): [],
        "\n".join(lines).replace("\n", "…\n", 4): ["trailing_off"],
    }
    rows = (
        quality.with_rule_bitmask(documents(spark, list(cases)))
        .orderBy("doc_id")
        .collect()
    )
    failed_rules = [
        [rule for rule, bit in quality.RULE_BITS.items() if row.failed & bit]
        for row in rows
    ]
    assert failed_rules == list(cases.values())


def test_policies_and_ablations_are_evaluated_from_bitmask(spark):
    short_bit, uppercase_bit, long_bit = (
        quality.RULE_BITS[rule] for rule in ("too_short", "shouting", "too_long")
    )
    rows = [(0, 1), (0, 1), (long_bit, 2), (short_bit, 4), (short_bit, 8)]
    rows += [(short_bit | uppercase_bit, 16), (uppercase_bit | long_bit, 32)]
    metrics_df = make_df(spark, rows, failed="bigint", n_words="bigint")
    policy = quality.QualityPolicy("trial-1", ("too_short", "shouting"))
    passed_df = quality.with_policy_result(metrics_df, policy).filter("kept")
    assert collect_sorted_rows(passed_df, "n_words", "policy") == [
        (1, "trial-1"),
        (1, "trial-1"),
        (2, "trial-1"),
    ]
    assert collect_sorted_rows(quality.compute_ablations(metrics_df, [policy])) == [
        ("trial-1", "shouting", 3, 2, 1, 32),
        ("trial-1", "too_short", 3, 3, 2, 12),
    ]


def test_empty_input_returns_no_metrics_or_ablations(spark, tmp_path):
    metrics_df = quality.write_quality_metrics(
        documents(spark, []), str(tmp_path / "ledger")
    )
    assert metrics_df.collect() == quality.compute_ablations(metrics_df).collect() == []


def test_corpus_filter_rejects_low_quality_text_and_keeps_prose(
    spark, corpus, corpus_rows
):
    rows = queries.quality_verdicts(spark, corpus).collect()
    assert sorted(row.doc_id for row in rows) == list(corpus_rows)
    verdicts_by_label = {0: [], 1: [], None: []}
    for row in rows:
        assert tuple(row[1:6]) == reference_measurements(
            corpus_rows[row.doc_id]["text"]
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
        if not row.base_failed:
            verdicts_by_label[corpus_rows[row.doc_id].get("quality")].append(row.kept)
    assert np.mean(verdicts_by_label[1]) > 0.97 and np.mean(
        verdicts_by_label[0]
    ) == pytest.approx(0, abs=0.1)
    passed_counts = {
        row.policy: row.kept
        for row in queries.quality_ablations(spark, corpus).collect()
    }
    assert passed_counts[quality.PROSE_POLICY.version] == sum(row.kept for row in rows)
