"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. Every stage except the last returns the
``documents`` columns plus any extra columns, regardless of name. Texts are never truncated, and
empty input produces empty output.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from fleetlens.llm.corpus import read_documents
from fleetlens.llm.jaccard_join import drop_near_duplicates
from fleetlens.llm.language import filter_by_language, train_language_model
from fleetlens.llm.line_dedup import drop_duplicate_lines
from fleetlens.llm.packing import assemble_sequences, pack_documents
from fleetlens.llm.queries import BYTE_TOKENIZER
from fleetlens.llm.secret_scan import redact_secrets
from fleetlens.llm.tokenizing import resolve_tokenizer_path, with_token_ids
from fleetlens.session import build_session, eager_shuffle_cleanup, materialize

END_ID = 0


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on ``lang`` and drop texts it cannot confidently classify.

    Drops null and empty texts, texts without letters, and texts where two languages tie. A null
    ``lang`` only excludes a row from training; if no row is labeled, all texts containing a letter
    are kept. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_language(docs, train_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, then drop documents with no remaining words.

    This also drops null and empty texts. Null ids sort first, and id ties are broken by text hash.
    Duplicate rows are treated as one document and all get the same result.
    """
    return drop_duplicate_lines(docs, count_as=None).filter(col("text").rlike(r"\S"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of exact and near-duplicates.

    Identical rows count as duplicates, as do all null, empty and blank texts. Null ids sort last,
    and id ties are broken by text hash.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders. Keeps all rows, including duplicates and null texts."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 1,024-token sequences; return one row per chunk with its token ids.

    A null or empty text encodes to just ``END_ID``. Duplicate rows and rows with null or duplicate
    ids are each packed. Extra columns are dropped.
    """
    texts = docs.select("doc_id", "text")
    chunks = pack_documents(
        with_token_ids(texts, resolve_tokenizer_path(BYTE_TOKENIZER), END_ID)
    )
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_documents(spark, sf_dir)
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write its padded sequences as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.corpus), END_ID).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
