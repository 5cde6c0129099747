"""Forecast each booking system's hourly volume as a baseline for detecting missing deliveries and spikes."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradesieve.functions.clock import (
    MINUTES_PER_HOUR,
    minute_interval,
    moment,
    period_index,
    period_start,
)
from tradesieve.session import checkpoint_dataframe

_SATURDAY = 5


def count_hourly_messages(
    messages: DataFrame, train_before: datetime, until: datetime
) -> DataFrame:
    """Count messages per source and hour from the first load day up to ``until``, filling empty hours with 0.

    Only sources that delivered before ``train_before`` are included.
    """
    one_hour = minute_interval(MINUTES_PER_HOUR)
    counts = checkpoint_dataframe(
        messages.groupBy(
            "source_system", period_index(F.col("loaded_at")).alias("load_hour")
        )
        .agg(F.count("*").alias("actual"))
        .withColumn("load_hour", period_start(F.col("load_hour")))
    )
    first_midnight = counts.agg(
        F.min("load_hour").cast("date").cast("timestamp_ntz")
    ).scalar()
    return (
        counts.filter(
            F.col("source_system").isNotNull()
            & (F.col("load_hour") < moment(train_before))
        )
        .select("source_system")
        .distinct()
        .withColumn("start", first_midnight)
        .select(
            "source_system",
            F.explode(F.sequence("start", moment(until) - one_hour, one_hour)).alias(
                "load_hour"
            ),
        )
        .join(counts, ["source_system", "load_hour"], "left")
        .fillna({"actual": 0})
    )


def forecast_volumes(
    messages: DataFrame, train_before: datetime, until: datetime
) -> DataFrame:
    """Return the ``actual`` and ``forecast`` volume per source for each hour from ``train_before`` up to ``until``.

    Each source uses one of two seasonal baselines. The median by hour and day type (weekday or weekend) is
    robust to outages and their catch-up bursts. The mean by hour and day of week captures weekly
    seasonality, and is used only if it has a lower absolute error on held-out training weeks.
    """
    hour = F.hour("load_hour")
    weekday = F.weekday("load_hour")
    source_window = Window.partitionBy("source_system")
    day_type_window = Window.partitionBy("source_system", hour, weekday >= _SATURDAY)
    weekday_window = Window.partitionBy("source_system", hour, weekday)
    train_volume = F.col("seen")
    leave_one_out_mean = F.try_divide(
        F.sum(train_volume).over(weekday_window) - train_volume,
        F.count(train_volume).over(weekday_window) - 1,
    )
    weekly_fits_better = (
        F.sum(
            F.abs(train_volume - F.col("other_weeks"))
            - F.abs(train_volume - F.col("typical"))
        ).over(source_window)
        < 0
    )
    return (
        count_hourly_messages(messages, train_before, until)
        .repartition("source_system")
        .withColumn(
            "seen", F.when(F.col("load_hour") < moment(train_before), F.col("actual"))
        )
        .withColumns(
            {
                "typical": F.median(train_volume).over(day_type_window),
                "weekly": F.avg(train_volume).over(weekday_window),
                "other_weeks": leave_one_out_mean,
            }
        )
        .withColumn(
            "forecast",
            F.coalesce(
                F.when(weekly_fits_better, F.col("weekly")), "typical", F.lit(0.0)
            ),
        )
        .filter(train_volume.isNull())
        .select("source_system", "load_hour", "actual", "forecast")
    )
