"""Test supervised toxicity training, text-only scoring and accuracy on held-out rows."""

import math
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm import queries, toxicity_features
from fleetlens.llm.toxicity import train_toxicity_model, with_toxicity
from fleetlens.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    extract_dense_features,
    count_term_votes,
)
from tests.fleet import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)

# "zorble" is an insult made up for these tests.
INSULT = "zorble"


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id="bigint", toxic="int")


def generate_text(rng, insults=0):
    words = ["".join(rng.choices("aeiklmn", k=3)) for _ in range(rng.randint(20, 80))]
    for _ in range(insults):
        words.insert(rng.randrange(len(words)), INSULT)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = [int(n % 5 == 0) for n in range(300)]
    docs = add_conflicting_columns(
        documents(spark, [generate_text(rng, 3 * label) for label in labels] + [None])
    )
    edge_case_labels = [(0, 1), (1, None), (None, 1), (300, 0), (999, 1)]
    return train_toxicity_model(
        docs, make_labels_df(spark, [*enumerate(labels), *edge_case_labels]), trees=3
    )


def test_features_match_hand_computed_values():
    lexicon = Lexicon(
        pa.array([INSULT, "zorb*"]), np.array([[1.0, 0.0], [0.5, 0.0]], np.float32)
    )
    texts = pa.array(["YOU big z0rble, zorbling!", "you", INSULT, INSULT, ""])
    rows = extract_dense_features(texts, lexicon, np.array([0, 0, 0, 1, 0]))
    sentence, _, insult_only, out_of_fold, empty = (
        dict(zip(FEATURES, row)) for row in rows
    )
    assert sentence == pytest.approx(
        {
            "word_density": 1 / 4,
            "stem_density": 0.5 / 4,
            "strong_density": 2 / 4,
            "evidence": 1.25 / 2,
            "second_person_rate": 1 / 4,
            "second_person_proximity": (1 / 2 + 0.5 / 3) / 4,
            "capitals_rate": 1 / 4,
            "punctuation_rate": 1 / 4,
            "obfuscation_rate": 1 / 4,
            "log_words": np.log(4),
        }
    )
    assert (insult_only["word_density"], insult_only["second_person_proximity"]) == (
        1,
        0,
    )
    assert not any(out_of_fold.values()) and not any(empty.values())


def reference_features(text: str, weights: dict[str, float]) -> list[float]:
    """Compute the features of an ASCII text by brute force over every sliding window of words."""
    words = text.split()
    leetspeak_table = str.maketrans(toxicity_features.LEETSPEAK_MAP)
    normalized = [
        w.lower().strip(string.punctuation).translate(leetspeak_table) for w in words
    ]
    normalized = [re.sub("[^a-z]", "", word) for word in normalized]
    word_weights = [weights.get(word, 0) for word in normalized]
    stem_weights = [
        max(weights.get(f"{word[:n]}*", 0) for n in (4, 6)) for word in normalized
    ]
    max_weights = list(map(max, word_weights, stem_weights))
    pronoun_positions = [
        n
        for n, word in enumerate(normalized)
        if word in toxicity_features.SECOND_PERSON
    ]
    distances = (
        [abs(n - pos) for pos in pronoun_positions if pos != n]
        for n in range(len(words))
    )
    proximities = [
        max((1 / d for d in word_distances if d <= 5), default=0)
        for word_distances in distances
    ]
    word_count = max(len(words), 1)
    window_size = min(max(len(words), 1), 250)

    def max_density(values: list[float]) -> float:
        return max(sum(values[n : n + 250]) for n in range(word_count)) / window_size

    def match_rate(pattern: str) -> float:
        return sum(bool(re.search(pattern, word)) for word in words) / word_count

    return [
        max_density([weight**2 for weight in word_weights]),
        max_density([weight**2 for weight in stem_weights]),
        max_density([weight >= 0.4 for weight in max_weights]),
        max_density([weight**2 for weight in max_weights]) * math.sqrt(window_size),
        len(pronoun_positions) / word_count,
        max_density(
            [weight * proximity for weight, proximity in zip(max_weights, proximities)]
        ),
        sum(map(str.isupper, words)) / word_count,
        match_rate("[!?]"),
        match_rate(toxicity_features.OBFUSCATION_PATTERN.replace(r"\pL", "[A-Za-z]")),
        math.log(window_size),
    ]


def test_features_match_reference_on_full_texts():
    rng = random.Random(3)
    weights = {INSULT: 0.75, "grob": 0.25, "zorb*": 0.125, "zorbli*": 0.5}
    vocabulary = [
        "YOU",
        "du,",
        "Z0rb.le!",
        "zorbling?",
        "gr0b",
        "zorb",
        "42",
        "--",
        *["fine"] * 20,
    ]
    texts = [
        "\n".join(rng.choices(vocabulary, k=word_count))
        for word_count in (0, 1, 7, 249, 250, 251, 900, 3)
    ]
    lexicon = Lexicon(
        pa.array(list(weights)), np.array([list(weights.values())], np.float32).T
    )
    actual = extract_dense_features(pa.array(texts), lexicon, np.zeros(len(texts), int))
    np.testing.assert_allclose(
        actual, [reference_features(text, weights) for text in texts], atol=1e-9
    )


def test_stem_gets_one_vote_per_distinct_normalized_word():
    terms, empty_terms = count_term_votes(
        pa.array(["Zorbling, z0rbling zorb a --", ""])
    ).to_pylist()
    votes = {term["term"]: term["votes"] for term in terms}
    assert (
        votes == {"a": 1, "zorb": 1, "zorbling": 1, "zorb*": 2, "zorbli*": 1}
        and empty_terms == []
    )


def test_separates_plain_obfuscated_and_localized_abuse_from_clean_text(spark, model):
    rng = random.Random(2)
    obfuscated_text = generate_text(rng, 3).replace(INSULT, "Z0rb.le")
    toxic_tail_text = " ".join(
        generate_text(rng, insults=3 * (n >= 400)) for n in range(405)
    )
    docs = documents(
        spark,
        [generate_text(rng), generate_text(rng, 3), obfuscated_text, toxic_tail_text],
    )
    scores = [
        row.score for row in with_toxicity(docs, model).orderBy("doc_id").collect()
    ]
    assert model.calibration is not None
    assert scores[0] < 0.1 and min(scores[1:]) > 0.9


def test_edge_case_rows_score_low_and_duplicate_texts_score_equally(spark, model):
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS))
    )
    result = with_toxicity(docs, model)
    rows = result.collect()
    assert (
        len(rows)
        == 2 * len({(row.text, row.score) for row in rows})
        == 2 * len(EDGE_CASE_TEXTS)
    )
    assert all(0 <= row.score < 0.5 for row in rows)
    assert_conflicting_columns_preserved(result, "score")
    assert with_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.0), ([(0, 0)], 0.0), ([(0, 1), (1, 1)], 1.0)]
)
def test_falls_back_to_base_rate_without_both_classes(spark, known, score):
    docs = documents(spark, ["one", None])
    scored_df = with_toxicity(
        docs, train_toxicity_model(docs, make_labels_df(spark, known))
    )
    assert [row.score for row in scored_df.collect()] == [score, score]


def test_trains_and_scores_with_only_two_labels(spark):
    docs = documents(spark, ["same", "same"])
    model = train_toxicity_model(docs, make_labels_df(spark, [(0, 0), (1, 1)]), trees=2)
    assert [row.score for row in with_toxicity(docs, model).collect()] == pytest.approx(
        [0.5, 0.5]
    )
    assert model.calibration is not None


def test_oversized_lexicon_raises_instead_of_truncating(spark):
    docs = documents(spark, [INSULT] * 40 + ["fine"] * 160)
    labels_df = make_labels_df(spark, [(n, int(n < 40)) for n in range(200)])
    with pytest.raises(ValueError, match="max_terms"):
        train_toxicity_model(docs, labels_df, max_terms=2)


def test_predicts_held_out_labels(spark, corpus, corpus_rows):
    rows = queries.toxicity_scores(spark, corpus).collect()
    assert sorted(row.doc_id for row in rows) == list(corpus_rows)
    held_out = [
        (corpus_rows[row.doc_id].get("toxic"), row) for row in rows if row.held_out
    ]
    toxic, clean = (
        [row for label, row in held_out if label == target] for target in (1, 0)
    )
    assert np.mean([a.score > b.score for a in toxic for b in clean]) > 0.9
    assert np.mean([row.predicted for row in toxic]) > 0.6
    assert np.mean([row.predicted for row in clean]) < 0.05
