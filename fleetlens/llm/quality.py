"""Document quality rules, with failures stored as a bitmask in a metrics table.

Texts are scanned once to compute metrics and set one bit per failed rule. Policies are masks over
those bits, so applying a new policy or running a rule ablation does not require another text scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from fleetlens.llm.batches import Words, get_bytes_and_offsets, with_arrow_columns

SYMBOLS = b"#*$%&|<>"
BULLETS = tuple(bullet.encode() for bullet in ("- ", "* ", "•", "‣", "◦"))
ELLIPSES = (b"...", "…".encode())

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_repeat_words",
    "n_letter_words",
    "n_capital_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# Failure condition per rule. Append only: a rule's position determines its bit in stored tables.
# Thresholds follow Rae et al., "Scaling Language Models" (2021), and are language-agnostic.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_long": "n_words > 100000",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "shouting": "100 * n_capital_words > 50 * n_words",
    "repeated_lines": "n_dup_lines > 1 AND 100 * n_dup_lines > 30 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
}
RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass. Published versions must not change."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """Bitmask of the rules in this policy."""
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def keeps(self) -> Column:
        """Return a predicate that is true for metrics rows that pass this policy."""
        return col("failed").bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy("base-1", ("too_short", "repeated_phrases"))
PROSE_POLICY = QualityPolicy(
    "prose-1",
    (
        *BASE_POLICY.rules,
        "odd_word_length",
        "many_symbols",
        "few_letters",
        "shouting",
        "repeated_lines",
        "bullet_list",
        "trailing_off",
    ),
)


def with_rule_bitmask(docs: DataFrame) -> DataFrame:
    """Add ``METRIC_COLUMNS``, computed over each full text, and the ``failed`` rule bitmask.

    Words are delimited by ASCII whitespace, and blank lines are ignored. A word counts as repeated
    if it is part of a trigram that occurs more than once in the text. Null or empty texts get 0 for
    every metric and fail only ``too_short``. Rows are processed independently, without a shuffle.
    """
    metrics_df = with_arrow_columns(
        docs, dict.fromkeys(METRIC_COLUMNS, "long"), _compute_text_metrics
    )
    failure_bits = (
        expr(condition).cast("long") * RULE_BITS[rule]
        for rule, condition in RULES.items()
    )
    return metrics_df.withColumn(
        "failed", reduce(lambda a, b: a.bitwiseOR(b), failure_bits)
    )


def write_quality_metrics(docs: DataFrame, path: str) -> DataFrame:
    """Write ``doc_id``, metrics and the rule bitmask to a new Parquet table and return it."""
    metrics_df = with_rule_bitmask(docs.select("doc_id", "text")).drop("text")
    metrics_df.write.parquet(path)
    return docs.sparkSession.read.schema(metrics_df.schema).parquet(path)


def with_policy_result(
    metrics_df: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Add ``kept`` (whether the row passes the policy) and ``policy`` (the policy version)."""
    return metrics_df.withColumns(
        {"kept": policy.keeps(), "policy": lit(policy.version)}
    )


def compute_ablations(
    metrics_df: DataFrame,
    policies: Sequence[QualityPolicy] = (BASE_POLICY, PROSE_POLICY),
) -> DataFrame:
    """Per policy and rule, count documents kept, failing the rule, and rejected by that rule alone.

    Metrics are first aggregated to one row per distinct bitmask, so the work after the initial scan
    does not grow with corpus size. Empty input returns no rows.
    """
    bitmask_counts = metrics_df.groupBy("failed").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rule_structs = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule).alias("rule"),
            lit(RULE_BITS[rule]).cast("long").alias("bit"),
            col("failed").bitwiseAND(policy.mask).alias("counted"),
        )
        for policy in policies
        for rule in policy.rules
    ]

    def sum_if(column: str, condition: str) -> Column:
        return F.sum(when(expr(condition), col(column)).otherwise(0))

    return (
        bitmask_counts.select("documents", "words", inline(array(*rule_structs)))
        .groupBy("policy", "rule")
        .agg(
            sum_if("documents", "counted = 0").alias("kept"),
            sum_if("documents", "(counted & bit) != 0").alias("failing"),
            sum_if("documents", "counted = bit").alias("freed"),
            sum_if("words", "counted = bit").alias("freed_words"),
        )
    )


def _compute_text_metrics(texts: pa.Array) -> dict:
    words = Words.of(texts)
    data, offsets = get_bytes_and_offsets(texts)
    symbol_positions = np.flatnonzero(np.isin(data, list(SYMBOLS), kind="table"))
    line_counts = np.array(
        [_compute_line_counts(text) for text in texts.cast(pa.binary()).to_pylist()]
    )
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        "n_repeat_words": words.count(_repeated_ngram_mask(words)),
        "n_letter_words": words.total(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_capital_words": words.total(pc.utf8_is_upper(words.vocabulary)),
        **dict(
            zip(
                ("n_lines", "n_dup_lines", "n_bullet_lines", "n_ellipsis_lines"),
                line_counts.T,
            )
        ),
    }


def _compute_line_counts(text: bytes) -> tuple[int, int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(lines),
        len(lines) - len(set(lines)),
        sum(line.lstrip().startswith(BULLETS) for line in lines),
        sum(line.rstrip().endswith(ELLIPSES) for line in lines),
    )


def _repeated_ngram_mask(words: Words, n: int = 3) -> np.ndarray:
    """Flag words in n-grams that repeat within a text, using exact matches rather than hashes."""
    starts = np.flatnonzero(words.owners[: 1 - n] == words.owners[n - 1 :])
    ngram_ids = words.owners[starts]
    for offset in range(n):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(words.codes), bool)
    for offset in range(n):
        mask[repeated_starts + offset] = True
    return mask
