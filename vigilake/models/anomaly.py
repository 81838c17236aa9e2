"""Anomaly scoring of API clients by Mahalanobis distance from the population mean."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    lit,
    log1p,
)

from vigilake.sources.scratch import materialize
from vigilake.topics import API

# Added to the covariance diagonal so that a constant feature cannot make the matrix singular.
_RIDGE = 0.001


def client_anomaly_scores(api_df: DataFrame) -> DataFrame:
    """Return each client's activity counts and `anomaly_score`, its squared Mahalanobis distance from the mean."""
    requests_by_client = api_df.filter(col("client_ip").isNotNull()).groupBy(
        "client_ip"
    )
    clients_df = materialize(
        requests_by_client.agg(
            count("*").alias("requests"),
            count_if(API.is_bad).alias("errors"),
            count_distinct("endpoint").alias("endpoints"),
            count_distinct("user_agent").alias("user_agents"),
        )
    )
    features = [
        log1p("requests"),
        col("errors") / col("requests"),
        log1p("endpoints"),
        log1p("user_agents"),
    ]
    means, covariance = clients_df.agg(
        array(*map(avg, features)),
        array(*[array(*[covar_pop(x, y) for y in features]) for x in features]),
    ).first()
    if means[0] is None:
        return clients_df.withColumn("anomaly_score", lit(0.0))

    # In whitened coordinates the distance is a sum of squares, which rounding cannot make negative.
    whitening = np.linalg.inv(
        np.linalg.cholesky(np.array(covariance) + _RIDGE * np.eye(len(features)))
    )
    centered = [feature - mean for feature, mean in zip(features, means)]
    whitened = [
        sum(feature * weight for feature, weight in zip(centered, row))
        for row in whitening.tolist()
    ]
    return clients_df.withColumn("anomaly_score", sum(value**2 for value in whitened))
