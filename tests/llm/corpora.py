"""Small corpora for testing the corpus operators. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Edge cases: null, empty and blank texts, unusual scripts and whitespace, and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\n  ",
    "a",
    " a  b   c \n d\t e ",
    "It's 12345 o'clock, isn't it?\r\nWe'll see...",
    "naïve café café İstanbul ΟΔΟΣ ẞ ﬁn",
    "日本語のテキスト 😀👩‍👩‍👧 \x00\x1c\x1f \x85 x  y  z　   w  ",
    "before  <|endoftext|> after<|endoftext|><|endoftext|>\n <|endoftext",
    "ab" * 20_000,
    "!" * 3_000 + " " * 3_000 + "\n" * 300 + "end",
    " ".join(f"w{n % 7919}" for n in range(40_000)),
]

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
bucket member digest tokens line line_no text_hash size count start length offset lane rank root
features label prediction probability rawPrediction fold kept failed n_words score lang_pred spans
token_ids decoded class_id n_links fingerprint n_removed_lines input0 tie
""".split()


def documents(spark: SparkSession, texts, ids=None, **columns) -> DataFrame:
    """Create a documents DataFrame in three partitions, numbered from 0 unless ``ids`` are given."""
    arrays = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
    }
    return spark.createDataFrame(pa.table(arrays)).coalesce(3)


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add each conflicting column not already present, plus one whose name requires quoting."""
    missing_columns = [
        name for name in [*CONFLICTING_COLUMNS, "odd.name"] if name not in docs.columns
    ]
    return docs.withColumns(dict.fromkeys(missing_columns, lit("mine")))


def assert_conflicting_columns_preserved(result: DataFrame, *replaced: str) -> None:
    """Assert that ``add_conflicting_columns`` columns appear once, unchanged unless ``replaced``."""
    assert len(set(result.columns)) == len(result.columns)
    row = result.first()
    assert {
        name for name in [*CONFLICTING_COLUMNS, "odd.name"] if row[name] != "mine"
    } == set(replaced)


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    """Generate random words with a skewed frequency distribution."""
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(num_words)]


def mutate_words(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_words = [f"n{rng.randrange(10**6)}"]
        words[index : index + 1] = rng.choice(
            [
                new_words,
                new_words + words[index : index + 1],
                [] if index else new_words,
            ]
        )
    return words


def ids_of(token_ids: bytes) -> list[int]:
    """Unpack a binary ``token_ids`` value into a list of ids."""
    return np.frombuffer(token_ids, "<u4").tolist()
