"""Test that token files round-trip losslessly and preserve order."""

import zlib
from itertools import accumulate

import numpy as np
import pytest

from fleetlens.llm import pfor, queries
from fleetlens.llm.token_files import CHUNKS_DIR, read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    ids_of,
    add_conflicting_columns,
)

RNG = np.random.default_rng(1)
TOKEN_SEQUENCES = {
    "none": [],
    "one": [7],
    "constant": [5] * 600,
    "extremes": [0, 2**32 - 1] * 200,
    "wide": RNG.integers(0, 2**32, 1000),
    "narrow_with_outliers": np.where(
        RNG.random(1024) < 0.02, 2**31, RNG.integers(900, 916, 1024)
    ),
}


@pytest.mark.parametrize("percentile", [0.01, 0.5, 0.97, 1.0])
@pytest.mark.parametrize("name", TOKEN_SEQUENCES)
def test_token_id_ranges_round_trip(name, percentile):
    ids = np.array(TOKEN_SEQUENCES[name], np.uint32)
    token_file = pfor.TokenFile(pfor.encode([None, -3], [0, len(ids)], ids, percentile))
    assert (token_file.doc_ids, token_file.offsets.tolist()) == (
        [None, -3],
        [0, 0, len(ids)],
    )
    for start, stop in [
        (0, None),
        (0, 0),
        (3, 9),
        (255, 257),
        (256, 512),
        (300, 5000),
        (9, 3),
    ]:
        assert token_file.ids(start, stop).tolist() == ids[start:stop].tolist()


def test_outliers_do_not_increase_block_bit_width():
    ids = np.array(TOKEN_SEQUENCES["narrow_with_outliers"], np.uint32)
    patched_size, unpatched_size = (
        len(pfor.encode([1], [len(ids)], ids, percentile)) for percentile in (0.9, 1.0)
    )
    assert patched_size < 0.75 * len(ids) and unpatched_size > 3.5 * len(ids)


def test_rejects_truncated_files_and_invalid_magic_bytes():
    content = pfor.encode(
        [1], [1000], np.array(TOKEN_SEQUENCES["wide"], np.uint32), 0.9
    )
    # Both inputs are deliberately corrupted for this test.
    for corrupted in (content[:-9], b"OTHER" + content[5:]):
        with pytest.raises(ValueError):
            pfor.TokenFile(corrupted)


def test_edge_case_rows_are_written_in_id_order_across_chunks(
    spark, tmp_path, word_bpe
):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "no id"]
    ids = [*range(2**40, 2**40 - len(EDGE_CASE_TEXTS), -1), -5, -5, None]
    output_dir = str(tmp_path / "with blank")
    docs = add_conflicting_columns(documents(spark, texts, ids))
    write_token_files(
        docs, output_dir, word_bpe.path, end_id=1, text_bytes_per_chunk=64
    )
    # Simulate a partial file left behind by a failed write attempt.
    attempt_dir = tmp_path / "with blank" / CHUNKS_DIR / "_temporary"
    attempt_dir.mkdir()
    (attempt_dir / "part-00000-lost.parquet").write_bytes(b"half a file")

    ordered = sorted(zip(ids, texts), key=lambda row: (row[0] is not None, row[0]))
    tokens = [[*word_bpe(text), 1] for _, text in ordered]
    starts = accumulate(map(len, tokens), initial=0)
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [(row.doc_id, row.start, ids_of(row.token_ids)) for row in rows] == [
        (doc_id, start, token_ids)
        for (doc_id, _), start, token_ids in zip(ordered, starts, tokens)
    ]
    assert spark.read.parquet(f"{output_dir}/{CHUNKS_DIR}").count() > 5
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, word_bpe.path, end_id=1)


def test_token_files_round_trip_on_hadoop_filesystem(
    spark, tmp_path, word_bpe, settings
):
    output_dir = "viewfs://corpus/mounted/tokens"
    with settings({"fs.viewfs.mounttable.corpus.link./mounted": tmp_path.as_uri()}):
        write_token_files(
            documents(spark, ["far away"]), output_dir, word_bpe.path, end_id=1
        )
        (row,) = read_token_files(spark, output_dir).collect()
    assert (row.doc_id, row.start, ids_of(row.token_ids)) == (
        0,
        0,
        [*word_bpe("far away"), 1],
    )


def test_empty_input_writes_empty_corpus(spark, tmp_path, word_bpe):
    write_token_files(documents(spark, []), str(tmp_path), word_bpe.path, end_id=1)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_index_lists_every_document(spark, corpus, corpus_rows, word_bpe, settings):
    expected, start = [], 0
    for doc_id, row in corpus_rows.items():
        ids = np.array([*word_bpe(row["text"]), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            sorted(map(tuple, queries.token_file_index(spark, corpus).collect()))
            == expected
        )
