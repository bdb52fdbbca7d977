"""Tests that fingerprint similarity reflects the content overlap between two texts."""

import random
import zlib
from itertools import combinations

import pytest

from fleetlens.llm.fingerprints import (
    HASH_MULTIPLIER,
    BASE64_ALPHABET,
    fingerprint,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.compare import collect_sorted_rows
from tests.fleet import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    add_conflicting_columns,
)


def compute_similarities(spark, pairs):
    pairs_df = make_df(spark, pairs, a="string", b="string")
    scores = pairs_df.select(
        fingerprint_similarity("a", "b"), fingerprint_similarity("b", "a")
    ).collect()
    assert all(score_ab == score_ba for score_ab, score_ba in scores)
    return [score_ab for score_ab, _ in scores]


def reference_signatures(text: bytes) -> dict[int, str]:
    """Compute a text's signatures byte by byte, keyed by block size."""
    min_block_size = next(3 << n for n in range(64) if (3 << n) * 64 >= len(text))
    signatures = {}
    for block_size in (min_block_size, 2 * min_block_size):
        chunks, window, last_trigger = [bytearray()], 0, 0
        for end, byte in enumerate(text, 1):
            chunks[-1].append(byte)
            window = window >> 8 | byte << 48
            if window * int(HASH_MULTIPLIER) % 2**64 < 2**64 // block_size:
                chunks += [bytearray()] * (8 * (end - last_trigger) >= block_size)
                last_trigger = end
        signatures[block_size] = "".join(
            BASE64_ALPHABET[zlib.crc32(chunk) % 64] for chunk in chunks if chunk
        )
    return signatures


def reference_edit_similarity(first: str, second: str) -> float:
    """Compute normalized Levenshtein similarity using the full dynamic programming table."""
    costs = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(second):
            costs.append(
                min(prev_costs[j] + (a != b), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    max_length = max(len(first), len(second))
    return (max_length - costs[-1]) / max(max_length, 4)


def test_signatures_and_similarity_match_reference(spark):
    words = generate_words(random.Random(3), 900)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(" ".join(words[start:]) for start in range(0, 900, 130)),
    ]
    signatures = [reference_signatures(text.encode()) for text in texts]
    expected = [
        ":".join(
            [
                str(min(by_block_size)),
                *by_block_size.values(),
                f"{zlib.crc32(text.encode()):08x}",
            ]
        )
        for text, by_block_size in zip(texts, signatures)
    ]
    result = with_fingerprints(documents(spark, texts))
    assert collect_sorted_rows(result, "doc_id", "fingerprint") == list(
        enumerate(expected)
    )
    expected_scores = [
        max(
            (
                reference_edit_similarity(a[size], b[size])
                for size in a.keys() & b.keys()
            ),
            default=0,
        )
        for a, b in combinations(signatures, 2)
    ]
    assert compute_similarities(
        spark, list(combinations(expected, 2))
    ) == pytest.approx(expected_scores)


def test_similarity_matches_known_values(spark):
    base = "6:ABCDEFGH:WXYZ:0"
    expected = {
        base: 1.0,
        "6:ABCDEFxx:Wxxx:1": 0.75,
        "6:Axxxxxxx:WXxx:1": 0.5,
        "12:WXYZq:xx:1": 0.8,
        "3:xxxx:ABCD:1": 0.5,
        "24:ABCDEFGH:WXYZ:1": 0.0,
        None: None,
    }
    assert compute_similarities(spark, [(base, other) for other in expected]) == list(
        expected.values()
    )
    assert compute_similarities(
        spark, [("3:A:A:0", "3:A:A:1"), ("3:::0", "3:::0")]
    ) == [0.25, 1.0]


@pytest.mark.parametrize("words", [150, 3000, 100_000])
def test_similarity_decreases_with_edited_fraction(spark, words):
    rng = random.Random(words)
    text, other = (
        " ".join(generate_words(rng, words, 10**6)).encode() for _ in range(2)
    )
    half = len(text) // 2
    variants = [
        b"a new start " + text,
        text[:-9] + b"a new end",
        text[:half] + other[:half],
        other,
    ]
    pairs = [(fingerprint(text), fingerprint(variant)) for variant in variants]
    prefix_added, suffix_replaced, half_replaced, unrelated = compute_similarities(
        spark, pairs
    )
    assert min(prefix_added, suffix_replaced) > 0.85 > half_replaced > 0.25 > unrelated
    assert fingerprint(variants[1]) != fingerprint(text)


def test_fingerprint_length_is_bounded_for_repetitive_text():
    rng = random.Random(1)
    for period in (1, 7, 50, 400, 3000):
        assert len(fingerprint(rng.randbytes(period) * (200_000 // period))) < 800


def test_handles_edge_cases_and_duplicate_texts(spark):
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS))
    )
    result = with_fingerprints(docs).withColumn(
        "own", fingerprint_similarity("fingerprint", "fingerprint")
    )
    rows = result.collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert all(
        row.fingerprint == fingerprint((row.text or "").encode()) for row in rows
    )
    assert len({row.fingerprint for row in rows}) == len(EDGE_CASE_TEXTS) - 1
    assert {row.own for row in rows} == {1.0}
    assert_conflicting_columns_preserved(result, "fingerprint")
    assert with_fingerprints(documents(spark, [])).collect() == []
