"""Fleet-wide MLlib models for host load profiles and trigger firing risk."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    log1p,
    posexplode,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from fleetlens.functions.clock import DAY, WEEK
from fleetlens.functions.kinds import CPU, DISK, MEMORY, used_memory_percent
from fleetlens.session import materialize
from fleetlens.sources.schemas import MAX_SEVERITY

PROFILE_KINDS = (CPU, MEMORY, DISK)


def compute_host_utilization(metrics: DataFrame) -> DataFrame:
    """Compute mean CPU, memory and disk usage for hosts that report all three as percentages."""
    kind, value = col("tipo"), col("valor")
    utilization = when(
        kind == MEMORY, used_memory_percent("item_name", value)
    ).otherwise(value)
    means = (avg(when(kind == name, utilization)).alias(name) for name in PROFILE_KINDS)
    return metrics.groupBy("hostid").agg(*means).dropna()


def cluster_load_profiles(
    utilization: DataFrame, max_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster hosts with k-means, adding each host's ``profile`` and centroid ``distance``."""
    utilization = materialize(utilization)
    # With at most max_clusters distinct points, each point is its own centroid.
    centroids = utilization.select(*PROFILE_KINDS).distinct().take(
        max_clusters + 1
    ) or [(0.0, 0.0, 0.0)]
    if len(centroids) > max_clusters:
        points = utilization.select(
            array_to_vector(array(*PROFILE_KINDS)).alias("features")
        )
        centroids = (
            KMeans(k=max_clusters, seed=seed, maxIter=50).fit(points).clusterCenters()
        )

    def distance_to(centroid) -> Column:
        deltas = (
            col(kind) - float(value) for kind, value in zip(PROFILE_KINDS, centroid)
        )
        return sqrt(sum(delta**2 for delta in deltas))

    candidates = [
        struct(
            distance_to(centroid).alias("distance"), lit(cluster_id).alias("profile")
        )
        for cluster_id, centroid in enumerate(sorted(centroids, key=tuple))
    ]
    return utilization.withColumn("nearest", array_min(array(*candidates))).select(
        *utilization.columns, "nearest.profile", "nearest.distance"
    )


def predict_firing_risk(
    triggers: DataFrame, problem_events: DataFrame, cutoff: int, history_weeks: int = 3
) -> DataFrame:
    """Predict each trigger's ``risk`` of firing in the week after ``cutoff``.

    A logistic regression is trained on labels from the week before ``cutoff`` and features from
    the preceding weeks, then scored with the feature window moved forward one week. Activity is
    measured in days with a firing, so event storms and duplicates carry no extra weight. The
    ``fired`` column holds the actual outcome.
    """
    week_lags = range(history_weeks + 1)
    days_back = floor((cutoff - col("clock")) / DAY)
    weeks_back = floor(col("days_back") / 7)
    activity = (
        problem_events.filter(
            col("clock").between(cutoff - len(week_lags) * WEEK + 1, cutoff + WEEK)
        )
        .select("triggerid", days_back.alias("days_back"))
        .distinct()
        .groupBy("triggerid")
        .agg(
            array(*(count_if(weeks_back == lag) for lag in week_lags)).alias(
                "active_days"
            ),
            bool_or(weeks_back < 0).alias("fired"),
        )
    )
    trigger_activity = materialize(
        triggers.select("triggerid", "priority").join(activity, "triggerid", "left")
    )

    def get_active_days(lag: int) -> Column:
        return zeroifnull(col("active_days")[lag])

    def build_features(week_offset: int) -> list[Column]:
        active_days = [
            get_active_days(week_offset + lag) for lag in range(history_weeks)
        ]
        priority = greatest(least("priority", lit(MAX_SEVERITY)), lit(0))
        return [log1p(sum(active_days)), log1p(active_days[0]), priority / MAX_SEVERITY]

    intercept, weights = _fit_logistic(
        trigger_activity, build_features(1), get_active_days(0) > 0
    )
    log_odds = sum(
        (w * feature for w, feature in zip(weights, build_features(0))), lit(intercept)
    )
    return trigger_activity.select(
        "triggerid",
        (1 / (1 + exp(-log_odds))).alias("risk"),
        coalesce("fired", lit(False)).alias("fired"),
    )


def _fit_logistic(
    rows: DataFrame, features: list[Column], label: Column
) -> tuple[float, list[float]]:
    """Fit a logistic regression on low-cardinality features and return its intercept and weights.

    Rows are counted per feature combination (at most about a thousand for any fleet), and the
    model is trained on those counts in a deterministic order. A small pseudocount for both classes
    keeps the fit finite when only one class is present.
    """
    grouped = rows.groupBy(array(*features).alias("values")).agg(
        array(count_if(~label), count_if(label)).alias("counts")
    )
    label_counts = grouped.select(
        "values", posexplode("counts").alias("label", "count")
    )
    examples = materialize(label_counts.orderBy("values", "label"))
    if examples.isEmpty():
        return 0.0, []
    training_data = examples.withColumns(
        {"features": array_to_vector("values"), "weight": col("count") + 0.01}
    )
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=30).fit(
        training_data
    )
    return model.intercept, model.coefficients.toArray().tolist()
