"""Machine learning models trained on the Silver tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vigilake.functions.time import utc_midnight
from vigilake.models.anomaly import client_anomaly_scores
from vigilake.models.behaviour import cluster_by_behaviour
from vigilake.models.forecast import backtest
from vigilake.models.templates import extract_message_templates
from vigilake.models.traffic import TrafficClassifier
from vigilake.operators.events import get_latest_date
from vigilake.sources.datasets import read, read_silver
from vigilake.topics import API, AUTH, FIREWALL


def firewall_traffic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify connections from the last three ingestion dates with a model trained on all earlier dates."""
    firewall = read(spark, data_dir, FIREWALL.name)
    is_recent = col("ingestion_timestamp") >= utc_midnight(
        get_latest_date(firewall) - timedelta(days=2)
    )
    predictions = TrafficClassifier.fit(firewall.filter(~is_recent)).predict(
        firewall.filter(is_recent)
    )
    output_cols = [
        "kafka_timestamp",
        "source_ip",
        "source_port",
        "destination_ip",
        "action",
        "traffic_class",
    ]
    return predictions.select(*output_cols, "predicted_class", "confidence")


def source_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all IPs into five clusters by their behaviour across the three topics."""
    return cluster_by_behaviour(read_silver(spark, data_dir))


def api_client_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each API client by its deviation from typical client behaviour."""
    return client_anomaly_scores(read(spark, data_dir, API.name))


def event_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly volume per topic for the last three dates from earlier data, alongside the actuals."""
    return backtest(read_silver(spark, data_dir))


def auth_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring templates from login messages, flagging rare and new ones."""
    return extract_message_templates(read(spark, data_dir, AUTH.name))
