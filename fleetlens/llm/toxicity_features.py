"""Dense text features for toxicity classification."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlens.llm.batches import Words, lengths_to_offsets

# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = """
you your yours yourself youre u ur
du dich dir dein deine euch euer
tu toi ton vous votre vos
tú tus usted ustedes vosotros
""".split()

# Characters substituted for letters in obfuscated words.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
OBFUSCATION_PATTERN = r"\pL[0-9@$*#!]+\pL|\pL[._-]\pL[._-]\pL"

# Prefixes of these lengths act as stems, so learned weights generalize to other inflections.
STEM_LENGTHS = (4, 6)

# A text gives a stem one vote per distinct word with that stem, up to this cap.
MAX_VOTES = 8

# Densities use the highest-scoring window of this many words, so text length cannot dilute abuse.
PEAK_WINDOW_WORDS = 250
PROXIMITY_WINDOW_WORDS = 5
STRONG_WEIGHT = 0.4

FEATURES = (
    "word_density",
    "stem_density",
    "strong_density",
    "evidence",
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "log_words",
)


@dataclass(frozen=True)
class Lexicon:
    """Informative words and stems. ``weights`` has one row per term and one column per variant."""

    terms: pa.Array
    weights: np.ndarray

    def look_up(self, terms: pa.Array) -> np.ndarray:
        """Return each term's row of weights, or zeros for out-of-vocabulary terms."""
        row_indices = (
            pc.index_in(terms, self.terms).fill_null(len(self.terms)).to_numpy()
        )
        return np.pad(self.weights, [(0, 1), (0, 0)])[row_indices]


def count_term_votes(texts: pa.Array) -> pa.Array:
    """Return each text's distinct words and stems as a list of ``(term, votes)`` structs."""
    words = Words.of(texts)
    normalized, *_ = _normalize_and_stem(words.vocabulary)
    distinct = normalized.fill_null("").dictionary_encode()
    text_indices, codes, _ = _count_pairs(
        words.owners, distinct.indices.to_numpy()[words.codes]
    )
    forms = _normalize_and_stem(distinct.dictionary)
    terms = pa.concat_arrays(forms).dictionary_encode()
    codes = terms.indices.fill_null(-1).to_numpy().reshape(len(forms), -1)[:, codes]
    text_indices = np.broadcast_to(text_indices, codes.shape)
    is_valid = codes >= 0
    text_indices, codes, counts = _count_pairs(text_indices[is_valid], codes[is_valid])
    fields = [terms.dictionary.take(codes), pa.array(np.minimum(counts, MAX_VOTES))]
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["term", "votes"])
    )


def _count_pairs(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, code) pairs in ascending order, with their counts."""
    pairs, counts = np.unique(text_indices << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def extract_dense_features(
    texts: pa.Array, lexicon: Lexicon, variants: np.ndarray
) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text, using that text's lexicon variant."""
    words = Words.of(texts)
    vocabulary = words.vocabulary
    word_counts = np.maximum(words.counts, 1)
    window_sizes = np.minimum(word_counts, PEAK_WINDOW_WORDS)
    normalized, *stems = _normalize_and_stem(vocabulary)
    weight_index = words.codes, variants[words.owners]
    word_weights = lexicon.look_up(normalized)[weight_index]
    stem_weights = np.maximum.reduce([lexicon.look_up(stem) for stem in stems])[
        weight_index
    ]
    weights = np.maximum(word_weights, stem_weights)
    is_second_person = np.asarray(pc.is_in(normalized, pa.array(SECOND_PERSON)))

    def peak_density(word_scores: np.ndarray) -> np.ndarray:
        return _max_window_sum(words, word_scores) / window_sizes

    features = {
        "word_density": peak_density(word_weights**2),
        "stem_density": peak_density(stem_weights**2),
        "strong_density": peak_density(weights >= STRONG_WEIGHT),
        "evidence": peak_density(weights**2) * np.sqrt(window_sizes),
        "second_person_rate": words.total(is_second_person) / word_counts,
        "second_person_proximity": peak_density(
            weights * _second_person_proximity(words, is_second_person)
        ),
        "capitals_rate": words.total(pc.utf8_is_upper(vocabulary)) / word_counts,
        "punctuation_rate": words.total(pc.match_substring_regex(vocabulary, "[!?]"))
        / word_counts,
        "obfuscation_rate": words.total(
            pc.match_substring_regex(vocabulary, OBFUSCATION_PATTERN)
        )
        / word_counts,
        "log_words": np.log(window_sizes),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _normalize_and_stem(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the lowercased, deobfuscated words, then their stems; null if a word is too short."""
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), string.punctuation)
    is_non_alpha = pc.invert(pc.utf8_is_alpha(normalized))
    deobfuscated = normalized.filter(is_non_alpha)
    for symbol, letter in LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    deobfuscated = pc.replace_substring_regex(deobfuscated, r"[^\pL\pM]+", "")
    normalized = pc.replace_with_mask(normalized, is_non_alpha, deobfuscated)
    lengths = pc.utf8_length(normalized)
    forms = [pc.if_else(pc.greater(lengths, 0), normalized, None)]
    for length in STEM_LENGTHS:
        stem = pc.utf8_rpad(
            pc.utf8_slice_codeunits(normalized, 0, length), length + 1, "*"
        )
        forms.append(pc.if_else(pc.greater_equal(lengths, length), stem, None))
    return forms


def _max_window_sum(words: Words, word_scores: np.ndarray) -> np.ndarray:
    """Return each text's maximum rolling sum of sparse scores over ``PEAK_WINDOW_WORDS`` words."""
    hits = np.flatnonzero(word_scores)
    # Leave a gap after each text so that windows never cross text boundaries.
    positions = hits + words.owners[hits] * PEAK_WINDOW_WORDS
    prefix_sums = np.concatenate([[0], np.cumsum(word_scores[hits], dtype=np.float64)])
    window_sums = (
        prefix_sums[1:]
        - prefix_sums[
            np.searchsorted(positions, positions - PEAK_WINDOW_WORDS, "right")
        ]
    )
    max_sums = np.zeros(len(words.counts))
    np.maximum.at(max_sums, words.owners[hits], window_sums)
    return max_sums


def _second_person_proximity(words: Words, is_second_person: np.ndarray) -> np.ndarray:
    """Return each word's inverse distance to the nearest second-person word in the same text.

    The value is 0 if there is none within ``PROXIMITY_WINDOW_WORDS``.
    """
    proximity = np.zeros(len(words.codes))
    positions = np.flatnonzero(is_second_person[words.codes])
    for distance in range(PROXIMITY_WINDOW_WORDS, 0, -1):
        for neighbours in (positions - distance, positions + distance):
            in_bounds = (neighbours >= 0) & (neighbours < len(proximity))
            same_text = (
                words.owners[neighbours[in_bounds]]
                == words.owners[positions[in_bounds]]
            )
            proximity[neighbours[in_bounds][same_text]] = 1 / distance
    return proximity
