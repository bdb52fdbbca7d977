"""Secret detection using regex patterns and randomness tests.

Three patterns match known secret formats. Every other long token is a *candidate* and is scored by
the tests in the ``randomness`` module. Real keys have uniformly distributed p-values, while names,
paths and words cluster near 0, so the false discovery rate above a cutoff can be estimated from the
corpus itself (Storey, "A direct approach to false discovery rates", 2002). The tests have less
power on short tokens, so cutoffs are fitted per encoding and length bucket. Short identifiers made
of abbreviations and digits can look as random as keys, resulting in false positives.
"""

import bisect
import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, inline

from fleetlens.llm.batches import with_arrow_columns
from fleetlens.llm.corpus import refresh_char_counts, temp_column_name
from fleetlens.llm.randomness import infer_encoding, randomness_p_value

# Known secret formats. Their order breaks ties between spans with the same start offset.
SECRET_PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "hex": re.compile(r"([0-9a-f]{24,})"),
}
# Minimum length of each pattern's last capture group; shorter matches are dropped.
MIN_VALUE_CHARS = {"assign": 6, "access": 20, "hex": 24}

RANDOM_KIND = "random"
CANDIDATE_PATTERN = re.compile(r"([A-Za-z0-9+/_-]{20,})={0,2}")

# Texts that do not match this pattern cannot contain a span; Arrow filters them out much faster.
PREFILTER_PATTERN = r"[A-Za-z0-9+/_-]{20}|(?i:passw|secret|token|api_?key)"

# Lower bounds of the length buckets, and the p-value levels from which cutoffs are selected.
LENGTH_BUCKETS = (20, 24, 32, 48, 64, 128)
P_VALUE_LEVELS = (0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3)

Cutoffs = Mapping[tuple[str, int], float]


class Span(NamedTuple):
    """The location of a secret as code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


def fit_cutoffs(docs: DataFrame, false_discovery_rate: float = 0.05) -> Cutoffs:
    """Fit the minimum p-value for flagging a candidate as a secret, per encoding and length bucket.

    Counts every candidate in every document. Only one count per encoding, length bucket and p-value
    level is collected to the driver, regardless of corpus size.
    """

    def bin_candidates(texts: pa.Array) -> dict:
        bins_by_row = [[] for _ in range(len(texts))]
        for row, text in _prefilter_texts(texts):
            for _, stratum, p in _iter_candidates(text, find_pattern_spans(text)):
                bins_by_row[row].append(
                    (*stratum, bisect.bisect_right(P_VALUE_LEVELS, p) - 1)
                )
        return {"found": bins_by_row}

    output_schema = {
        "found": "array<struct<encoding: string, length: int, level: int>>"
    }
    candidates = with_arrow_columns(
        docs.select("text"), output_schema, bin_candidates
    ).select(inline("found"))
    counts = (
        candidates.filter("level >= 0").groupBy("encoding", "length", "level").count()
    )
    histograms = defaultdict(lambda: [0] * len(P_VALUE_LEVELS))
    for encoding, length_bucket, level, count in counts.collect():
        histograms[encoding, length_bucket][level] = count
    return {
        key: find_lowest_cutoff(counts, false_discovery_rate)
        for key, counts in histograms.items()
    }


def find_lowest_cutoff(histogram: list[int], false_discovery_rate: float) -> float:
    """Return the lowest p-value level whose estimated false discovery rate is within the target.

    ``histogram`` counts the p-values between consecutive levels. Candidates in the last bin are
    assumed to be real keys and used to estimate the number of keys above each lower level. The
    estimate includes a margin for sampling error so that keys are not missed in small samples.
    """
    top_bin_count = histogram[-1]
    estimated_keys = (top_bin_count + 2 * math.sqrt(top_bin_count) + 2) / (
        1 - P_VALUE_LEVELS[-1]
    )
    for i, level in enumerate(P_VALUE_LEVELS):
        if estimated_keys * (1 - level) >= (1 - false_discovery_rate) * sum(
            histogram[i:]
        ):
            return level
    return P_VALUE_LEVELS[-1]


def with_secret_spans(docs: DataFrame, cutoffs: Cutoffs | None = None) -> DataFrame:
    """Add ``spans``, an array of detected secrets as (kind, start, end) structs, sorted by start.

    Pattern matches are always included and may overlap. A candidate that meets its cutoff is added
    with kind ``random`` unless a pattern match covers it. If omitted, ``cutoffs`` are fitted on
    ``docs``. Null or empty texts have no spans.
    """
    cutoffs = fit_cutoffs(docs) if cutoffs is None else cutoffs

    def scan_batch(texts: pa.Array) -> dict:
        spans_by_row = {
            row: find_spans(text, cutoffs) for row, text in _prefilter_texts(texts)
        }
        return {"spans": [spans_by_row.get(row, []) for row in range(len(texts))]}

    output_schema = {"spans": "array<struct<kind: string, start: long, end: long>>"}
    return with_arrow_columns(docs, output_schema, scan_batch)


def redact_secrets(
    docs: DataFrame, placeholder: str = "[SECRET]", cutoffs: Cutoffs | None = None
) -> DataFrame:
    """Replace secrets with ``placeholder``, merging overlapping spans, and update ``n_chars``.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """
    cutoffs = fit_cutoffs(docs) if cutoffs is None else cutoffs
    redacted_col = temp_column_name()

    def redact_batch(texts: pa.Array) -> dict:
        redacted_texts = [None] * len(texts)
        for row, text in _prefilter_texts(texts):
            parts, cursor = [], 0
            for span in find_spans(text, cutoffs):
                if span.start >= cursor:
                    parts += [text[cursor : span.start], placeholder]
                cursor = max(cursor, span.end)
            if parts:
                redacted_texts[row] = "".join(parts) + text[cursor:]
        return {redacted_col: redacted_texts}

    redacted_df = with_arrow_columns(docs, {redacted_col: "string"}, redact_batch)
    return refresh_char_counts(
        redacted_df.withColumn("text", coalesce(redacted_col, "text")).drop(
            redacted_col
        )
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return ``SECRET_PATTERNS`` matches sorted by start. Spans of the same kind do not overlap."""
    spans = [
        Span(kind, *match.span())
        for kind, pattern in SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match.groups()[-1]) >= MIN_VALUE_CHARS[kind]
    ]
    return sorted(spans, key=lambda span: span.start)


def find_spans(text: str, cutoffs: Cutoffs) -> list[Span]:
    """Return all secret spans in ``text``, sorted by start."""
    pattern_spans = find_pattern_spans(text)
    candidates = _iter_candidates(text, pattern_spans)
    random_spans = [
        span
        for span, stratum, p in candidates
        if p >= cutoffs.get(stratum, P_VALUE_LEVELS[0])
    ]
    return sorted(pattern_spans + random_spans, key=lambda span: span.start)


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    row_indices = np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    return zip(row_indices.tolist(), texts.take(row_indices).to_pylist())


def _iter_candidates(
    text: str, pattern_spans: list[Span]
) -> Iterator[tuple[Span, tuple[str, int], float]]:
    """Yield (span, (encoding, length bucket), p-value) for candidates no pattern span covers."""
    span_index = covered_end = 0
    for match in CANDIDATE_PATTERN.finditer(text):
        while (
            span_index < len(pattern_spans)
            and pattern_spans[span_index].start <= match.start()
        ):
            covered_end = max(covered_end, pattern_spans[span_index].end)
            span_index += 1
        token = match[1]
        if match.end(1) > covered_end and (encoding := infer_encoding(token)):
            length_bucket = LENGTH_BUCKETS[
                bisect.bisect_right(LENGTH_BUCKETS, len(token)) - 1
            ]
            yield Span(RANDOM_KIND, *match.span()), (
                encoding,
                length_bucket,
            ), randomness_p_value(token, encoding)
