"""Forecasting of daily usage hours."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from playhead.functions.clock import calendar_date
from playhead.functions.columns import all_not_null
from playhead.functions.numbers import watched_hours


def forecast_hours(
    sessions: DataFrame, cutoff: date, days: int = 7, half_life_days: float = 28
) -> DataFrame:
    """Return forecast and actual hours per media type for ``days`` dates starting at ``cutoff``.

    Usage has weekly seasonality, so the forecast is the exponentially weighted mean of the same weekday
    before ``cutoff``. Days without usage are zero-filled from each media type's first session onward.
    """
    last_day = lit(cutoff + timedelta(days=days - 1))
    daily_hours = (
        sessions.filter(all_not_null("media_type"))
        .groupBy("media_type", calendar_date("session_start").alias("date"))
        .agg(watched_hours().alias("hours"))
        .groupBy("media_type")
        .agg(
            F.min("date").alias("first_day"),
            map_from_entries(collect_list(struct("date", "hours"))).alias("hours_on"),
        )
        .filter(col("first_day") < cutoff)
        .withColumn("date", explode(sequence("first_day", last_day)))
        .select(
            "media_type",
            "date",
            zeroifnull(col("hours_on")[col("date")]).alias("actual_hours"),
        )
    )
    age_days = datediff(lit(cutoff), "date")
    weight = when(age_days > 0, F.pow(lit(0.5), age_days / half_life_days))

    def weighted_mean(*partition_cols: Column) -> Column:
        window = Window.partitionBy("media_type", *partition_cols)
        return try_divide(
            F.sum(weight * col("actual_hours")).over(window), F.sum(weight).over(window)
        )

    forecast = coalesce(weighted_mean(weekday("date")), weighted_mean())
    return daily_hours.withColumn("forecast_hours", forecast).filter(
        col("date") >= cutoff
    )
