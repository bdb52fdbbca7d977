"""Corpus jobs that each apply one operator to a table in a folder and report per-row results.

When an operator's output is as large as the corpus, the report contains checksums instead, which
can be used to compare results across runs or systems.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from fleetlens.llm import quality
from fleetlens.llm.bpe import with_bpe_ids
from fleetlens.llm.conversation_repair import (
    renumber_turns,
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from fleetlens.llm.corpus import (
    fold,
    read_conversations,
    read_documents,
    read_embeddings,
    read_labels,
)
from fleetlens.llm.fingerprints import with_fingerprints, with_similarity_to_next
from fleetlens.llm.jaccard_join import with_similarity_clusters
from fleetlens.llm.language import train_language_model, with_language
from fleetlens.llm.line_dedup import drop_duplicate_lines
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.secret_scan import SECRET_PATTERNS, with_secret_spans
from fleetlens.llm.simhash import compute_simhash_components
from fleetlens.llm.token_files import read_token_files, write_token_files
from fleetlens.llm.tokenizing import token_count, resolve_tokenizer_path, with_token_ids
from fleetlens.llm.toxicity import train_toxicity_model, with_toxicity
from fleetlens.llm.whitening import fit_whitening, with_whitened_embeddings
from fleetlens.session import materialize, create_work_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning the token count and checksums of both outputs."""
    path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizers)
    return with_bpe_ids(_read_texts(spark, folder), path, round_trip=True).select(
        "doc_id",
        token_count().alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the corpus to token files with EOS token ID 1 and return an index of their contents."""
    output = output or create_work_dir(spark)
    path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizers)
    write_token_files(_read_texts(spark, folder), output, path, end_id=1)
    return read_token_files(spark, output).select(
        "doc_id",
        "start",
        token_count().alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack the corpus into 1,024-token sequences with EOS token ID 0; return one row per chunk."""
    path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizers)
    return pack_documents(
        with_token_ids(_read_texts(spark, folder), path, end_id=0)
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model with 20% of the labels held out, then score every document."""
    docs = _read_texts(spark, folder)
    is_holdout = fold(5).eqNullSafe(0)
    model = train_toxicity_model(docs, read_labels(spark, folder).filter(~is_holdout))
    return with_toxicity(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of direct matches."""
    return with_similarity_clusters(_read_texts(spark, folder)).drop("text")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a fuzzy fingerprint for each document."""
    return with_fingerprints(_read_texts(spark, folder)).drop("text")


def neighbour_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fingerprint similarity between each document and the next."""
    return with_similarity_to_next(_read_texts(spark, folder)).select(
        "doc_id", "fingerprint", "near_next"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove near-duplicates of earlier lines; return each text and its removed line count."""
    return drop_duplicate_lines(_read_texts(spark, folder))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each text's secrets as ``kind:start:end``; count and checksum the pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return with_secret_spans(_read_texts(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language classifier with a 25% holdout, then predict every document's language."""
    docs = read_documents(spark, folder)
    is_holdout = fold(4).eqNullSafe(2)
    model = train_language_model(docs.filter(~is_holdout))
    predictions = with_language(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(
    spark: SparkSession, folder: str, ledger: str | None = None
) -> DataFrame:
    """Write the quality metrics table and evaluate the base and prose policies on each document."""
    return quality.with_policy_result(
        _create_quality_metrics_table(spark, folder, ledger)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
    )


def quality_ablations(
    spark: SparkSession, folder: str, ledger: str | None = None
) -> DataFrame:
    """Write the quality metrics table and report what each rule alone rejects, per policy."""
    return quality.compute_ablations(
        _create_quality_metrics_table(spark, folder, ledger)
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the lowest ID in its near-duplicate component."""
    components = compute_simhash_components(_read_texts(spark, folder))
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a whitening transform on all embeddings and return the top 32 components of each."""
    embeddings = read_embeddings(spark, folder)
    return with_whitened_embeddings(embeddings, fit_whitening(embeddings)).select(
        "vec_id", "whitened"
    )


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation's turns after applying the minimum-cost structural repair."""
    return explode_repaired_turns(
        repair_conversations(read_conversations(spark, folder))
    )


def renumbered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the repaired conversations as a drop-in replacement for the input table."""
    return renumber_turns(
        materialize(repair_conversations(read_conversations(spark, folder)))
    )


def conversation_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Report each conversation's error counts, minimum repair cost and repair audit trail."""
    return build_repair_report(repair_conversations(read_conversations(spark, folder)))


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_documents(spark, folder).select("doc_id", "text")


def _create_quality_metrics_table(
    spark: SparkSession, folder: str, path: str | None
) -> DataFrame:
    return quality.write_quality_metrics(
        _read_texts(spark, folder), path or f"{create_work_dir(spark)}/ledger"
    )
