"""Test SimHash fingerprints, pairs and connected components against a brute-force reference."""

import random
import re
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from xxhash import xxh64_intdigest

from fleetlens.llm import queries, simhash
from tests.compare import collect_sorted_rows
from tests.fleet import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    mutate_words,
    generate_words,
    add_conflicting_columns,
)

ALL_BITS = 2**64 - 1


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1)) if words
    ]
    hash_bits = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * c.count("1") > len(c)] for c in zip(*hash_bits)), 2
    )


def reference_components(fingerprints: dict[int, int]) -> dict[int, int]:
    labels = {doc_id: doc_id for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2 and labels[a] != labels[
            b
        ]:
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return labels


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def make_fingerprints_df(spark, values):
    return make_df(
        spark, [(to_signed_int64(value),) for value in values], fingerprint="bigint"
    )


def reference_links(values, max_distance: int) -> list[tuple[int, int]]:
    pairs = combinations(sorted({to_signed_int64(value) for value in values}), 2)
    return [
        (a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


def test_fingerprints_match_reference_on_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "Two WORDS", "a tie of votes", "É é É é É"]
    hashed_df = simhash.with_simhash(add_conflicting_columns(documents(spark, texts)))
    expected = [
        (n, to_signed_int64(plain_fingerprint(text))) for n, text in enumerate(texts)
    ]
    assert collect_sorted_rows(hashed_df, "doc_id", "fingerprint") == expected
    assert_conflicting_columns_preserved(hashed_df, "fingerprint")


def test_grid_cell_encodes_bit_count_per_segment(spark):
    cells = (simhash.grid_cell(col("fingerprint"), width) for width in (4, 2, 1))
    actual = make_fingerprints_df(spark, [0xF7A1_0000_0000_00C5]).select(*cells).first()
    expected = [0x4321_0000_0000_0022, 0xA651_0000_0000_0085, 0xF7A1_0000_0000_00C5]
    assert [cell & ALL_BITS for cell in actual] == expected


@pytest.mark.parametrize(
    ("distance", "cell_points"), [(0, 99), (1, 99), (2, 99), (2, 3), (3, 99)]
)
def test_hamming_pairs_match_brute_force(spark, distance, cell_points):
    rng, values = random.Random(4), []
    for center in (0, ALL_BITS, 1 << 63, *(rng.getrandbits(64) for _ in range(5))):
        mutable_bits = [0, 1, 2, 3, 62, 63, *rng.sample(range(4, 62), 6)]
        flips = (rng.sample(mutable_bits, rng.randrange(5)) for _ in range(60))
        values += [center ^ sum(1 << bit for bit in bits) for bits in flips]
    pairs_df = simhash.find_hamming_pairs(
        make_fingerprints_df(spark, values), distance, cell_points
    )
    assert collect_sorted_rows(pairs_df) == reference_links(values, distance)


def test_skewed_cell_is_split_on_finer_grids_without_losing_pairs(spark, monkeypatch):
    original_verify = simhash._verified
    max_cell_sizes = []

    def verify_spy(candidates_df, distance):
        max_cell_sizes.append(
            candidates_df.agg(zeroifnull(F.max("visitors"))).first()[0]
        )
        return original_verify(candidates_df, distance)

    monkeypatch.setattr(simhash, "_verified", verify_spy)
    skewed_values = [int("".join(digits), 16) for digits in product("3569ac", repeat=4)]
    pairs_df = simhash.find_hamming_pairs(
        make_fingerprints_df(spark, skewed_values), cell_points=70
    )
    assert collect_sorted_rows(pairs_df) == reference_links(skewed_values, 2)
    assert max_cell_sizes[0] == 0 and 0 < max(max_cell_sizes) <= 70


def test_components_include_transitive_near_duplicates(spark):
    rng, texts = random.Random(9), [None, "", " \n"]
    for _ in range(6):
        words = generate_words(rng, 900)
        for _ in range(25):
            texts.append(" ".join(words := mutate_words(rng, words, 1)))
    rng.shuffle(texts)
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    expected = reference_components(fingerprints)
    components_df = simhash.compute_simhash_components(documents(spark, texts))
    assert (
        dict(collect_sorted_rows(components_df, "doc_id", "component_id")) == expected
    )
    assert any(
        (fingerprints[n] ^ fingerprints[label]).bit_count() > 2
        for n, label in expected.items()
    )


def test_incremental_update_matches_full_recompute(spark):
    rng = random.Random(3)
    texts = [None, "", "lone words here"]
    for _ in range(5):
        words = generate_words(rng, 900)
        texts += [" ".join(words := mutate_words(rng, words, 1)) for _ in range(25)]
    rng.shuffle(texts)
    docs = add_conflicting_columns(documents(spark, texts))
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    before = reference_components(
        {n: value for n, value in fingerprints.items() if n >= 80}
    )
    rows = [(n, to_signed_int64(fingerprints[n]), label) for n, label in before.items()]
    existing_df = make_df(
        spark, rows, doc_id="bigint", fingerprint="bigint", component_id="bigint"
    )
    after = reference_components(fingerprints)
    updated_df = simhash.update_simhash_components(
        add_conflicting_columns(existing_df), docs.filter("doc_id < 80")
    )
    assert collect_sorted_rows(updated_df) == [
        (n, to_signed_int64(fingerprints[n]), label) for n, label in after.items()
    ]
    assert len({after[n] for n in before}) < len(set(before.values()))


def test_incremental_update_handles_empty_batch_and_null_ids(spark):
    rows = [(None, 12, None), (None, 12, None), (None, 255, None), (9, 3, 9)]
    existing_df = make_df(
        spark, rows, doc_id="bigint", fingerprint="bigint", component_id="bigint"
    )
    assert (
        collect_sorted_rows(
            simhash.update_simhash_components(existing_df, documents(spark, []))
        )
        == rows
    )
    updated_df = simhash.update_simhash_components(
        existing_df, documents(spark, [None], ids=[4])
    )
    assert collect_sorted_rows(updated_df) == [
        (None, 12, 4),
        (None, 12, 4),
        rows[2],
        (4, 0, 4),
        (9, 3, 4),
    ]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    texts = [
        "the same words",
        "THE same  words",
        "the same words",
        "alone",
        "other",
        "more",
    ]
    docs = add_conflicting_columns(
        documents(spark, texts, ids=[5, None, 5, None, 7, 7])
    )
    components = collect_sorted_rows(
        simhash.compute_simhash_components(docs), "doc_id", "component_id"
    )
    assert components == [(None, None), (None, 5), (5, 5), (5, 5), (7, 7), (7, 7)]
    deduplicated_df = simhash.drop_simhash_duplicates(docs)
    expected = [(None, "alone"), (5, "the same words"), (7, "more"), (7, "other")]
    assert (
        deduplicated_df.columns,
        collect_sorted_rows(deduplicated_df, "doc_id", "text"),
    ) == (docs.columns, expected)
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert simhash.compute_simhash_components(documents(spark, [])).collect() == []


def test_simhash_groups_matches_reference_on_generated_corpus(
    spark, corpus, corpus_rows
):
    fingerprints = {
        doc_id: plain_fingerprint(row["text"]) for doc_id, row in corpus_rows.items()
    }
    expected = [
        (n, f"{fingerprints[n]:016x}", label)
        for n, label in reference_components(fingerprints).items()
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, corpus)) == expected
