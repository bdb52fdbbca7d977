"""Tests that each corpus pipeline stage processes the output of the previous stage."""

import random

import corpus_pipeline
from fleetlens.session import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents, ids_of, add_conflicting_columns


def test_each_stage_processes_edge_case_rows(spark, tmp_path, byte_bpe):
    rng = random.Random(1)

    def make_sentence(n_words):
        return " ".join("".join(rng.choices("klmnoprstu", k=6)) for _ in range(n_words))

    first = make_sentence(30)
    second = make_sentence(30)
    long_text = make_sentence(30_000)
    rewrapped = make_sentence(90)
    rows = [
        (None, make_sentence(20)),
        (1, first),
        (2, None),
        (3, "12345"),
        (4, f"{first} extra\n{second}"),
        (5, first),
        (6, rewrapped),
        (7, rewrapped[:314] + "\n" + rewrapped[315:]),
        # Fake password for this test.
        (8, "log in with password=hunter22 today"),
        (9, long_text),
        (9, long_text),
        (10, ""),
    ]
    ids, texts = zip(*rows)
    docs = add_conflicting_columns(
        documents(spark, texts, ids, lang=[None] + ["xx"] * (len(rows) - 1))
    )
    input_dtypes, doc_ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage[name] = [
            doc_id for doc_id, in collect_sorted_rows(docs, "doc_id")
        ]
    assert doc_ids_by_stage == {
        "language_id": [None, 1, 4, 5, 6, 7, 8, 9, 9],
        "line_dedup": [None, 1, 4, 6, 7, 8, 9, 9],
        "near_duplicates": [None, 1, 4, 6, 8, 9],
        "secret_scan": [None, 1, 4, 6, 8, 9],
    }

    tokens_by_doc = {}
    for piece in (
        corpus_pipeline.pack_sequences(spark, docs, "").orderBy("start").collect()
    ):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(ids_of(piece.token_ids))
    expected_texts = {
        None: texts[0],
        1: first,
        4: second,
        6: rewrapped,
        8: "log in with [SECRET] today",
    }
    assert tokens_by_doc == {
        doc_id: [*byte_bpe(text), 0]
        for doc_id, text in (expected_texts | {9: long_text}).items()
    }


def test_unlabelled_corpus_keeps_all_texts_with_letters(spark):
    docs = documents(spark, ["one", "日本語", "123", None], lang=[None] * 4)
    assert collect_sorted_rows(
        corpus_pipeline.identify_language(spark, docs, ""), "doc_id"
    ) == [(0,), (1,)]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, [], lang=[]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
