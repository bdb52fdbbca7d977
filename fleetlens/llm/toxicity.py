"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The lexicon behind the density features is learned from the labels, so it works for any language.
To avoid target leakage, training features are computed out of fold: the rows are split into folds,
and each row is featurized with a lexicon variant learned without its fold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    pmod,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from fleetlens.llm.batches import lengths_to_offsets, with_arrow_columns
from fleetlens.llm.corpus import temp_column_name, sanitized_text
from fleetlens.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    extract_dense_features,
    count_term_votes,
)
from fleetlens.session import materialize

NUM_FOLDS = 5
# This fold is held out for calibration; the trees are trained on the others.
CALIBRATION_FOLD = 0
# The inference variant: the mean of the out-of-fold variants, so its weights have the same scale.
FULL_LEXICON_VARIANT = NUM_FOLDS

# So many terms are tested that a term needs this many standard deviations to be significant.
WILSON_Z_SCORE = 3
MIN_WEIGHT = 0.1
# Calibration maps whole ranges to one value; blending in this much raw score preserves the ranking.
TIE_BREAK = 0.001
EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity scorer. Only ``base_rate`` is set if the labels have a single class."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_terms: int = 1_000_000,
    trees: int = 20,
    max_depth: int = 3,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``max_examples`` labelled documents are sampled by id hash. The lexicon holds all their
    informative terms and is collected to the driver, so exceeding ``max_terms`` raises
    ``ValueError``. A class too rare to split between training and calibration is used for both.
    Null ids and labels are ignored. Ids are deduplicated and count as toxic if any label is 1.
    """
    examples_df = materialize(_select_training_examples(docs, labels, max_examples))
    num_examples, base_rate = examples_df.agg(
        count("*"), zeroifnull(avg("label"))
    ).first()
    if base_rate in (0, 1):
        return ToxicityModel(base_rate)
    lexicon = _learn_lexicon(examples_df, base_rate, max_terms)
    features_df = materialize(
        _with_features(examples_df, "features", lexicon, col("fold"))
        .select("doc_id", "fold", "label", "features")
        .repartition(num_examples // EXAMPLES_PER_TASK + 1, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    is_holdout = col("fold") == CALIBRATION_FOLD
    split_counts_df = features_df.groupBy("label").agg(
        count_distinct(is_holdout).alias("sides")
    )
    is_rare_class = col("label").isin(
        [row.label for row in split_counts_df.collect() if row.sides < 2]
    )
    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=8,
        maxBins=128,
        seed=1,
    )
    gbt_model = classifier.fit(features_df.filter(~is_holdout | is_rare_class))
    scored_df = _with_tree_score(
        features_df.filter(is_holdout | is_rare_class), gbt_model, "features", "raw"
    )
    # Pre-aggregate to avoid skew: most texts share a few scores, and each would sort into one task.
    score_stats_df = scored_df.groupBy("raw").agg(
        avg("label").alias("label"), count("*").alias("texts")
    )
    calibration = IsotonicRegression(featuresCol="raw", weightCol="texts").fit(
        score_stats_df
    )
    return ToxicityModel(base_rate, lexicon, gbt_model, calibration)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a document is toxic, based only on its full text.

    A null or empty text is scored as having no toxicity signal. A model trained on fewer than two
    classes returns its base rate for every text. No shuffle is required.
    """
    if model.trees is None:
        return docs.withColumn("score", lit(float(model.base_rate)))
    features_col = temp_column_name()
    raw_col = temp_column_name()
    calibrated_col = temp_column_name()
    features_df = _with_features(
        docs, features_col, model.lexicon, lit(FULL_LEXICON_VARIANT)
    )
    scored_df = _with_tree_score(features_df, model.trees, features_col, raw_col)
    calibration = (
        model.calibration.copy()
        .setFeaturesCol(raw_col)
        .setPredictionCol(calibrated_col)
    )
    scored_df = calibration.transform(scored_df)
    score = (1 - TIE_BREAK) * col(calibrated_col) + TIE_BREAK * col(raw_col)
    return scored_df.withColumn("score", score).drop(
        features_col, raw_col, calibrated_col
    )


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels_df = (
        labels.select("doc_id", col("toxic").cast("double"))
        .filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .withColumn("fold", pmod(xxhash64("doc_id"), lit(NUM_FOLDS)))
    )


def _learn_lexicon(examples_df: DataFrame, base_rate: float, max_terms: int) -> Lexicon:
    """Weight each term by how significantly its fraction of toxic votes exceeds the base rate."""
    output_schema = {"terms": "array<struct<term: string, votes: long>>"}
    terms_df = with_arrow_columns(
        examples_df, output_schema, lambda texts: {"terms": count_term_votes(texts)}
    )
    metrics = {"votes": "votes", "toxic_votes": "votes * label", "toxic_texts": "label"}
    fold_aggs = [
        F.expr(f"sum(if(fold = {fold}, {expr}, 0)) AS {name}{fold}")
        for name, expr in metrics.items()
        for fold in range(NUM_FOLDS)
    ]

    def sum_out_of_fold(variant: int) -> list[Column]:
        folds = [fold for fold in range(NUM_FOLDS) if fold != variant]
        return [sum(col(f"{name}{fold}") for fold in folds) for name in metrics]

    weights = [
        _wilson_term_weight(*sum_out_of_fold(variant), base_rate)
        for variant in range(NUM_FOLDS)
    ]
    term_rows = (
        terms_df.select("fold", "label", inline("terms"))
        .groupBy("term")
        .agg(*fold_aggs)
        .select("term", array(*weights).alias("weights"))
        .filter(array_max("weights") > 0)
        .orderBy("term")
        .limit(max_terms + 1)
        .collect()
    )
    if len(term_rows) > max_terms:
        raise ValueError(f"over {max_terms} terms are telling; raise max_terms")
    matrix = np.array([row.weights for row in term_rows], np.float32).reshape(
        -1, NUM_FOLDS
    )
    matrix = np.column_stack([matrix, matrix.mean(axis=1)])
    return Lexicon(pa.array([row.term for row in term_rows], pa.string()), matrix)


def _wilson_term_weight(
    votes: Column, toxic_votes: Column, toxic_texts: Column, base_rate: float
) -> Column:
    """Rescale the Wilson lower bound on the toxic vote fraction from [base_rate, 1] to [0, 1]."""
    variance = toxic_votes * (votes - toxic_votes) / greatest(votes, lit(1))
    margin = WILSON_Z_SCORE * sqrt(variance + WILSON_Z_SCORE**2 / 4)
    lower_bound = (toxic_votes + WILSON_Z_SCORE**2 / 2 - margin) / (
        votes + WILSON_Z_SCORE**2
    )
    weight = (lower_bound - base_rate) / (1 - base_rate)
    return when((toxic_texts > 1) & (weight >= MIN_WEIGHT), weight).otherwise(0.0)


def _with_features(
    docs: DataFrame, output_col: str, lexicon: Lexicon, variant: Column
) -> DataFrame:
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)

    def featurize(texts: pa.Array, variants: pa.Array) -> dict:
        matrix = extract_dense_features(texts, lexicon_bc.value, variants.to_numpy())
        offsets = lengths_to_offsets([len(FEATURES)] * len(texts))
        return {output_col: pa.ListArray.from_arrays(offsets, matrix.ravel())}

    features_df = with_arrow_columns(
        docs, {output_col: "array<double>"}, featurize, [sanitized_text(), variant]
    )
    return features_df.withColumn(output_col, array_to_vector(col(output_col)))


def _with_tree_score(
    rows: DataFrame, trees: GBTClassificationModel, features_col: str, output_col: str
) -> DataFrame:
    trees = trees.copy().setFeaturesCol(features_col).setProbabilityCol(output_col)
    scored_df = trees.setRawPredictionCol("").setPredictionCol("").transform(rows)
    return scored_df.withColumn(output_col, vector_to_array(col(output_col))[1])
