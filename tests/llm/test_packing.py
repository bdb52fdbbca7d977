"""Tests that sequence packing places every token exactly once, with little padding."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from fleetlens.llm import queries
from fleetlens.llm.packing import (
    assemble_sequences,
    pack_documents,
    plan_sequences,
    find_best_fit,
)
from tests.llm.corpora import ids_of, add_conflicting_columns


def make_tokenized_df(spark, rows):
    encoded_rows = [
        (doc_id, None if ids is None else np.array(ids, "<u4").tobytes())
        for doc_id, ids in rows
    ]
    return spark.createDataFrame(encoded_rows, "doc_id long, token_ids binary")


def sequence_lengths(pieces, capacity):
    """Return the sequence lengths, asserting that each sequence is contiguous and within capacity."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    for _ in range(60):
        histogram, capacity = {
            rng.randint(1, 40): rng.randint(0, 3) for _ in range(4)
        }, rng.randint(0, 90)
        choices = product(*(range(count + 1) for count in histogram.values()))
        sums = (
            sum(n * length for n, length in zip(counts, histogram))
            for counts in choices
        )
        best_fit = find_best_fit(histogram, capacity)
        assert sum(best_fit.elements()) == max(
            total for total in sums if total <= capacity
        )
        assert best_fit <= Counter(histogram)


def test_minimum_slack_needs_two_sequences_where_first_fit_needs_three():
    plan = list(plan_sequences({5: 1, 4: 1, 3: 3, 2: 1}, 10))
    assert plan == [({5: 1, 3: 1, 2: 1}, 1), ({4: 1, 3: 2}, 1)]


def test_plan_for_billions_of_pieces_is_compact_and_uses_each_once():
    rng = random.Random(1)
    histogram = {
        length: rng.randrange(10**9) * (1100 - length) for length in range(1, 1025)
    }
    plan = list(plan_sequences(histogram, 1024))
    used_counts = Counter()
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 1024
        used_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert used_counts == histogram and len(plan) < 3 * 1024


def test_splits_packs_and_assembles_edge_case_rows(spark):
    rng = random.Random(2)
    lengths = [
        1,
        15,
        16,
        17,
        32,
        1000,
        *[5] * 50,
        *(rng.randint(1, 40) for _ in range(80)),
    ]
    rows = [
        (doc_id, [rng.randrange(1, 2**32) for _ in range(size)])
        for doc_id, size in enumerate(lengths)
    ]
    rows += [(None, [3, 4]), (-1, [9] * 20), (-1, [9] * 20), (-2, []), (-3, None)]
    packed_df = pack_documents(
        add_conflicting_columns(make_tokenized_df(spark, rows)), capacity=16
    )
    pieces = packed_df.collect()
    sequence_lengths(pieces, 16)
    contents = Counter(
        (p.doc_id, p.doc_tokens, p.start, *ids_of(p.token_ids)) for p in pieces
    )
    assert contents == Counter(
        (doc_id, len(ids), start, *ids[start : start + 16])
        for doc_id, ids in rows
        for start in range(0, len(ids or []), 16)
    )

    expected = defaultdict(lambda: [0] * 16)
    for p in pieces:
        expected[p.sequence_id][p.offset : p.offset + p.length] = ids_of(p.token_ids)
    for sequence_id, ids in expected.items():
        n_tokens = sum(p.length for p in pieces if p.sequence_id == sequence_id)
        expected[sequence_id] = ids[:n_tokens] if n_tokens.bit_count() == 1 else ids
    sequences = assemble_sequences(packed_df, pad_id=0, capacity=16).collect()
    assert {row.sequence_id: ids_of(row.token_ids) for row in sequences} == expected


def test_pads_sequences_unless_length_is_power_of_two(spark):
    pieces_df = spark.range(3, 6).selectExpr(
        *(f"id AS {name}" for name in ("sequence_id", "doc_id", "length")),
        "0 AS offset",
        "unhex(repeat('07000000', int(id))) AS token_ids",
    )
    sequences = (
        assemble_sequences(pieces_df, pad_id=0, capacity=6)
        .orderBy("sequence_id")
        .collect()
    )
    expected = [[7, 7, 7, 0, 0, 0], [7, 7, 7, 7], [7, 7, 7, 7, 7, 0]]
    assert [ids_of(row.token_ids) for row in sequences] == expected


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_tokenized_df(spark, [])).collect() == []


def test_corpus_is_packed_with_little_padding(spark, corpus, corpus_rows, byte_bpe):
    pieces = queries.packed_pieces(spark, corpus).collect()
    ids_by_doc = {
        doc_id: np.array([*byte_bpe(row["text"]), 0], "<u4")
        for doc_id, row in corpus_rows.items()
    }
    token_counts = Counter()
    for p in sorted(pieces, key=lambda piece: piece.start):
        assert (p.start, p.doc_tokens) == (
            token_counts[p.doc_id],
            len(ids_by_doc[p.doc_id]),
        )
        assert p.ids_crc32 == zlib.crc32(
            ids_by_doc[p.doc_id][p.start : p.start + p.length]
        )
        token_counts[p.doc_id] += p.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert np.mean(sequence_lengths(pieces, 1024)) > 0.99 * 1024
