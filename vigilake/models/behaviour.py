"""K-means clustering of IP addresses by behaviour."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, count_if, lit, log1p, when

from vigilake.concurrency import run_concurrently
from vigilake.operators.events import SilverTables
from vigilake.operators.frames import union_all
from vigilake.sources.scratch import materialize
from vigilake.topics import API, AUTH, FIREWALL

# Column names for each topic's counts: (bad events, all other events).
_COUNT_COLUMNS_BY_TOPIC = {
    AUTH: ("failed_logins", "other_logins"),
    FIREWALL: ("blocked_connections", "other_connections"),
    API: ("api_errors", "other_requests"),
}
_FEATURE_COLUMNS = [
    name for names in _COUNT_COLUMNS_BY_TOPIC.values() for name in names
]


def aggregate_ip_activity(silver: SilverTables) -> DataFrame:
    """Count the bad events and all other events in each topic per IP address."""
    events_df = union_all(
        df.select(
            col(topic.address).alias("ip"),
            when(topic.is_bad, _COUNT_COLUMNS_BY_TOPIC[topic][0])
            .otherwise(_COUNT_COLUMNS_BY_TOPIC[topic][1])
            .alias("kind"),
        )
        for topic, df in silver.items()
    )
    return (
        events_df.dropna()
        .groupBy("ip")
        .agg(*[count_if(col("kind") == name).alias(name) for name in _FEATURE_COLUMNS])
    )


def cluster_by_behaviour(
    silver: SilverTables, num_clusters: int = 5, num_restarts: int = 4
) -> DataFrame:
    """Return `aggregate_ip_activity` with a `cluster` id from k-means on the log-transformed counts.

    Many IP addresses have identical counts, so feature vectors are deduplicated and weighted by their number
    of addresses. The lowest-cost model from several seeded restarts is used.
    """
    activity_df = materialize(aggregate_ip_activity(silver))
    features = array_to_vector(array(*map(log1p, _FEATURE_COLUMNS)))
    weighted_df = materialize(activity_df.groupBy(*_FEATURE_COLUMNS).count())

    sample_rows = sorted(
        weighted_df.select(array(*_FEATURE_COLUMNS)).take(num_clusters + 1)
    )
    if len(sample_rows) <= num_clusters:
        distinct_points = array(*[lit(counts) for (counts,) in sample_rows]).cast(
            "array<array<long>>"
        )
        return activity_df.withColumn(
            "cluster",
            (array_position(distinct_points, array(*_FEATURE_COLUMNS)) - 1).cast("int"),
        )

    def fit_model(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, weightCol="count", maxIter=50).fit(
            weighted_df.withColumn("features", features)
        )

    best_model = min(
        run_concurrently(activity_df.sparkSession, fit_model, range(num_restarts)),
        key=lambda model: model.summary.trainingCost,
    )
    predictions_df = best_model.transform(activity_df.withColumn("features", features))
    return predictions_df.select(
        *activity_df.columns, col("prediction").alias("cluster")
    )
