"""Hourly message volume forecasts per topic, based on daily and weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    median,
    pmod,
    struct,
    timestamp_seconds,
    unix_seconds,
    weekday,
    when,
)

from vigilake.functions.columns import zero_if_null
from vigilake.functions.time import HOUR, floor_time, utc_midnight, utc_date
from vigilake.operators.events import SilverTables
from vigilake.operators.frames import union_all
from vigilake.sources.scratch import materialize

# Models are validated on this many trailing training days and must beat the baseline mean by a clear margin.
_VALIDATION_DAYS = 3
_ERROR_RATIO_THRESHOLD = 0.8

# Weight, in days, of the overall mean when used as a prior for the weekday or weekend mean.
_PRIOR_DAYS = 1.0


def hourly_volume(silver: SilverTables) -> DataFrame:
    """Count rows per topic and hour of `kafka_timestamp`, as `actual_rows`."""
    messages_df = union_all(
        df.select(
            lit(topic.name).alias("topic"),
            floor_time("kafka_timestamp", HOUR).alias("hour_start"),
        )
        for topic, df in silver.items()
    )
    return messages_df.groupBy("topic", "hour_start").agg(
        count("*").alias("actual_rows")
    )


def _build_model_forecasts(cutoff_date: date) -> dict[str, Column]:
    """Return each model's forecast expression, based on the same hour of day on dates before `cutoff_date`."""
    history = when(col("hour_start") < utc_midnight(cutoff_date), col("actual_rows"))
    hour_window = Window.partitionBy("topic", "hour")
    day_type_window = Window.partitionBy("topic", "hour", "is_weekend")
    mean = avg(history).over(hour_window)
    day_type_total = zero_if_null(F.sum(history).over(day_type_window))
    day_type_count = count(history).over(day_type_window)
    return {
        "mean": mean,
        "weekly_mean": (day_type_total + _PRIOR_DAYS * mean)
        / (day_type_count + _PRIOR_DAYS),
        "weekly_median": coalesce(median(history).over(day_type_window), mean),
    }


def forecast(
    volume_df: DataFrame,
    topics: list[str],
    train_start: date,
    forecast_start: date,
    horizon_days: int,
) -> DataFrame:
    """Forecast hourly volume for `horizon_days` from `forecast_start`, training on prior dates from `train_start`.

    Each hour is forecast as its mean over all earlier days, or as its mean or median over days of the same type
    (weekday or weekend). The median is robust to spikes but also ignores real growth, so each topic uses the
    model with the best validation error on its last training days.
    """
    bounds = [
        int(utc_midnight(day).timestamp())
        for day in (
            min(train_start, forecast_start),
            forecast_start + timedelta(days=horizon_days),
        )
    ]
    spine_df = volume_df.sparkSession.range(*bounds, step=3600).select(
        explode(lit(topics)).alias("topic"), timestamp_seconds("id").alias("hour_start")
    )
    series_df = spine_df.join(volume_df, spine_df.columns, "left").withColumn(
        "actual_rows", zero_if_null("actual_rows")
    )

    is_training = col("hour_start") < utc_midnight(forecast_start)
    hour = pmod(unix_seconds("hour_start"), lit(86_400))
    is_weekend = weekday(utc_date("hour_start")) >= 5
    validation_start = forecast_start - timedelta(days=_VALIDATION_DAYS)
    validation_forecasts = _build_model_forecasts(validation_start)
    final_forecasts = _build_model_forecasts(forecast_start)
    forecasts_df = series_df.withColumns(
        {"hour": hour, "is_weekend": is_weekend}
    ).withColumns(
        {
            name: struct(
                validation_forecasts[name].alias("trial"),
                final_forecasts[name].alias("final"),
            )
            for name in final_forecasts
        }
    )

    def score_model(name: str) -> Column:
        abs_error = F.abs(col(name)["trial"] - col("actual_rows"))
        mae = avg(
            when(
                is_training & (col("hour_start") >= utc_midnight(validation_start)),
                abs_error,
            )
        )
        adjusted_mae = zero_if_null(mae.over(Window.partitionBy("topic"))) * (
            _ERROR_RATIO_THRESHOLD if name == "mean" else 1.0
        )
        return struct(
            adjusted_mae.alias("error"),
            lit(name).alias("model"),
            col(name)["final"].alias("final"),
        )

    best_forecast = least(*map(score_model, final_forecasts))["final"]
    return forecasts_df.select(
        *series_df.columns, zero_if_null(best_forecast).alias("forecast_rows")
    ).filter(~is_training)


def backtest(silver: SilverTables, horizon_days: int = 3) -> DataFrame:
    """Forecast the tables' last `horizon_days` dates from earlier data, returning forecasts alongside actuals."""
    volume_df = materialize(hourly_volume(silver))
    min_date, max_date = volume_df.agg(
        utc_date(F.min("hour_start")), utc_date(F.max("hour_start"))
    ).first()
    if min_date is None:
        return volume_df.withColumn("forecast_rows", lit(0.0))
    return forecast(
        volume_df,
        [topic.name for topic in silver],
        min_date,
        max_date - timedelta(days=horizon_days - 1),
        horizon_days,
    )
