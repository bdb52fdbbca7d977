"""Classify items by name into the three metric kinds used in reports."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, rlike, when

CPU = "cpu"
MEMORY = "memoria"
DISK = "disco"

Keywords = Mapping[str, Sequence[str]]

# Keywords for each metric kind. If a name matches several kinds, the first listed takes precedence.
KIND_KEYWORDS: Keywords = {
    DISK: ("disk", "fs"),
    MEMORY: ("memory", "ram", "available"),
    CPU: ("cpu", "processor"),
}

# Keywords for items that measure free rather than used memory.
FREE_MEMORY_KEYWORDS = ("available", "free")


def _case_insensitive_pattern(letter: str) -> str:
    """Build a regex character class matching the characters that lowercase to ``letter``."""
    variants = {letter, letter.upper(), "\N{KELVIN SIGN}"}
    return f"[{''.join(re.escape(char) for char in sorted(variants) if char.lower() == letter)}]"


def contains_any_keyword(name: Column | str, keywords: Sequence[str]) -> Column:
    """Return whether ``name`` contains any of ``keywords`` as a case-insensitive substring.

    Uses a single regex to avoid ``lower``, whose Unicode tables take seconds to build in each JVM.
    """
    pattern = "|".join(
        "".join(map(_case_insensitive_pattern, word.lower())) for word in keywords
    )
    return rlike(name, lit(pattern))


def metric_kind(name: Column | str, keywords: Keywords = KIND_KEYWORDS) -> Column:
    """Return the metric kind for an item name, or null if no keyword matches."""
    return coalesce(
        *(
            when(contains_any_keyword(name, words), kind)
            for kind, words in keywords.items()
        )
    )


def free_memory_percent(name: Column | str, percent: Column) -> Column:
    """Return the free memory percentage, whether the item measures free or used memory."""
    return when(contains_any_keyword(name, FREE_MEMORY_KEYWORDS), percent).otherwise(
        100 - percent
    )


def used_memory_percent(name: Column | str, percent: Column) -> Column:
    """Return the used memory percentage, whether the item measures free or used memory."""
    return when(
        contains_any_keyword(name, FREE_MEMORY_KEYWORDS), 100 - percent
    ).otherwise(percent)
