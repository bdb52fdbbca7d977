"""Tests for training on labelled texts and predicting the language from text alone."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm import language, queries
from fleetlens.llm.language import (
    filter_by_language,
    train_language_model,
    with_language,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)

# Two synthetic languages.
SYLLABLES = {"ka": ["ka", "ru", "mi", "to"], "öl": ["öl", "sen", "pf", "ey"]}


def generate_text(rng, lang, n_words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    langs = list(SYLLABLES) * 20
    texts = [generate_text(rng, lang, 30) for lang in langs]
    docs = documents(spark, [*texts, None, "unlabelled"], lang=[*langs, "silent", None])
    return train_language_model(add_conflicting_columns(docs))


def test_learns_normalized_distributions_from_labelled_texts_only(model):
    assert model.languages == ("ka", "öl")
    assert np.exp(model.log_probabilities).sum(axis=1) == pytest.approx(
        [1, 1], rel=1e-4
    )


def reference_buckets(text: str) -> list[int]:
    """Return the hash buckets of the n-grams ending at each character, including leading padding."""
    chars = "\0" + re.sub(r"[\x00-\x60\x7b-\x7f]+", " ", f" {text.lower()} ")
    buckets = []
    for end in range(1, len(chars) + 1):
        for length in range(1, language.LONGEST_GRAM + 1):
            ngram_hash = 0
            for char in chars[max(0, end - length) : end]:
                ngram_hash = (ngram_hash + ord(char)) * int(language.MULTIPLIER) % 2**32
            buckets.append(ngram_hash >> (32 - language.BUCKET_BITS))
    return buckets


def test_posteriors_match_reference_naive_bayes(spark):
    rng = random.Random(4)
    langs = ["ka"] * 5 + ["öl"] * 2
    train_texts = [generate_text(rng, lang, 25) for lang in langs]
    counts = {lang: Counter() for lang in SYLLABLES}
    for lang, text in zip(langs, train_texts):
        counts[lang].update(reference_buckets(text))
    mixed_texts = [
        f"{generate_text(rng, 'ka', n)}, 12!\n{generate_text(rng, 'öl', n)}".upper()
        for n in (1, 3, 400)
    ]
    model = train_language_model(documents(spark, train_texts, lang=langs))

    for row in with_language(
        documents(spark, ["x", "to ey", *mixed_texts]), model
    ).collect():
        buckets, scores = reference_buckets(row.text), {}
        weight = min(1 / language.LONGEST_GRAM, language.EVIDENCE_CHARS / len(buckets))
        for lang, bucket_counts in counts.items():
            total = bucket_counts.total() + 0.1 * language.BUCKETS
            log_likelihood = sum(
                math.log((bucket_counts[bucket] + 0.1) / total) for bucket in buckets
            )
            scores[lang] = math.exp(
                weight * (log_likelihood + math.log(langs.count(lang) / len(langs)))
            )
        assert row.lang_pred == max(scores, key=scores.get)
        assert row.score == pytest.approx(
            max(scores.values()) / sum(scores.values()), abs=1e-4
        )


def test_prediction_uses_full_text(model):
    rng = random.Random(2)
    text = generate_text(rng, "ka", 12_000) + " " + generate_text(rng, "öl", 30_000)
    assert model.predict(pa.array([text, "KARU!!"]))[0].tolist() == ["öl", "ka"]


def test_score_is_independent_of_batching_and_window_size(model, monkeypatch):
    texts = ["z", "q x", "", "karu ölsen", "j"]
    unbatched_scores = [model.predict(pa.array([text]))[1][0] for text in texts]
    monkeypatch.setattr(language, "WINDOW_CHARS", 5)
    assert model.predict(pa.array(texts))[1] == pytest.approx(unbatched_scores)


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    texts = ["karumi", "karumi", "ölsen", "12 + 34 😀", *EDGE_CASE_TEXTS]
    docs = add_conflicting_columns(
        documents(spark, texts, [None, None, *range(len(texts) - 2)])
    )
    result = with_language(docs, model)
    rows = result.collect()
    assert len(rows) == len(texts)
    for row in rows:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letters else ["und"])
        assert 0.5 <= row.score <= 1 if has_letters else row.score == 0
    assert_conflicting_columns_preserved(result, "lang_pred", "score")
    filtered_df = filter_by_language(
        docs.filter("doc_id IS NULL OR doc_id < 6"), model, languages=["ka"]
    )
    assert (
        collect_sorted_rows(filtered_df, "text") == [("karumi",), ("karumi",)]
        and filtered_df.columns == docs.columns
    )


def test_tie_predicts_first_language_and_fails_confidence_filter(spark):
    docs = documents(spark, ["same", "same"], lang=["b", "a"])
    model = train_language_model(docs)
    assert (
        collect_sorted_rows(with_language(docs, model), "lang_pred", "score")
        == [("a", 0.5)] * 2
    )
    assert filter_by_language(docs, model).collect() == []


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = documents(spark, [], lang=[])
    model = train_language_model(empty_df)
    assert collect_sorted_rows(with_language(documents(spark, ["a"]), model)) == [
        (0, "a", "und", 0.0)
    ]
    assert with_language(empty_df, model).collect() == []


def test_classifies_held_out_documents_accurately(spark, corpus, corpus_rows):
    rows = queries.predicted_languages(spark, corpus).collect()
    assert sorted(row.doc_id for row in rows) == list(corpus_rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == corpus_rows[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert np.mean(is_correct) > 0.97
