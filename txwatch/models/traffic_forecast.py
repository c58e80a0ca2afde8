"""Hourly payment volume forecasts per merchant category.

A forecast is the product of the weekday's volume, the category's share of all payments, and the
hour's share of the category's daily volume. Spikes are capped before fitting, and the hourly
profile of a small category is shrunk toward the global profile. All history is used, with
exponentially decaying weights.
"""

from collections import defaultdict
from datetime import datetime, timedelta
from statistics import fmean, median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    zeroifnull,
)

from txwatch.functions.times import (
    DAY,
    HOUR,
    time_bucket_index,
    time_bucket_start,
    utc_hour,
)
from txwatch.storage.scratch import materialize

# Hourly counts are capped at this multiple of their median, plus three standard deviations.
_SPIKE_CAP_FACTOR = 1.3
# The payment count at which a category's own hourly profile weighs as much as the global one.
_HOURLY_PRIOR = 20_000
# The prior weight, in days, of the overall daily mean in each weekday's volume.
_WEEKDAY_PRIOR = 0.1


def hourly_counts(payments: DataFrame) -> DataFrame:
    """Count payments (`actual_count`) per merchant category and arrival `hour`."""
    hour = time_bucket_start("kafka_timestamp", HOUR).alias("hour")
    return payments.groupBy("merchant_category", hour).agg(
        count("*").alias("actual_count")
    )


def forecast(
    counts: DataFrame, start: datetime, hours: int = 72, half_life: timedelta = 28 * DAY
) -> DataFrame:
    """Return forecast and actual counts for the next `hours`, per category seen before `start`.

    A day's weight halves with every `half_life` of age, measured from the last recorded day.
    """
    counts = materialize(counts)
    history = counts.filter(col("hour") < start)
    day = time_bucket_index("hour", DAY)
    age_days = history.agg(F.max(day)).scalar() - day
    capped = _cap_spikes(history).withColumn(
        "weight", F.pow(0.5, age_days / (half_life / DAY))
    )
    weekday_volume, global_profile, total_volume = _global_seasonality(capped)

    weighted_volume = col("volume") * col("weight")
    hourly_sums = (
        F.sum(when(utc_hour("hour") == h, weighted_volume)) for h in range(24)
    )
    categories = capped.groupBy("merchant_category").agg(
        F.sum(weighted_volume).alias("volume"), array(*hourly_sums).alias("rhythm")
    )
    hour_of_day = utc_hour("hour").cast("int")
    volume = col("volume")
    hour_share = (
        zeroifnull(get("rhythm", hour_of_day))
        + _HOURLY_PRIOR * get(lit(global_profile), hour_of_day)
    ) / (volume + _HOURLY_PRIOR)
    expected = (
        get(lit(weekday_volume), _weekday("hour")) * volume / total_volume * hour_share
    )

    horizon = sequence(lit(start), lit(start + (hours - 1) * HOUR), lit(HOUR))
    forecasts = categories.withColumn("hour", explode(horizon)).select(
        "merchant_category", "hour", expected.alias("forecast_count")
    )
    return (
        forecasts.unionByName(
            counts.filter(col("hour") >= start), allowMissingColumns=True
        )
        .groupBy("merchant_category", col("hour").alias("forecast_hour"))
        .agg(
            expr("zeroifnull(max(actual_count)) AS actual_count"),
            expr("max(forecast_count) AS forecast_count"),
        )
        .filter("forecast_count IS NOT NULL")
    )


def _cap_spikes(counts: DataFrame) -> DataFrame:
    hour_window = Window.partitionBy("merchant_category", utc_hour("hour"))
    median_count = F.median("actual_count").over(hour_window)
    cap = _SPIKE_CAP_FACTOR * median_count + 3 * sqrt(median_count)
    return counts.select(
        "merchant_category", "hour", least("actual_count", cap).alias("volume")
    )


def _global_seasonality(capped: DataFrame) -> tuple[list[float], list[float], float]:
    """Return the volume per weekday, each hour's share of a day, and the total weighted volume."""
    day = time_bucket_index("hour", DAY).alias("day")
    # Collects one row per hour of history, regardless of the number of payments and categories.
    rows = (
        capped.groupBy(day, utc_hour("hour").alias("hour"), "weight")
        .sum("volume")
        .collect()
    )
    if not rows:
        return [0.0] * 7, [0.0] * 24, 1.0
    per_day = defaultdict(float)
    per_hour = [0.0] * 24
    weights = {}
    for day_index, hour, weight, volume in sorted(rows):
        per_day[day_index] += volume
        per_hour[hour] += volume * weight
        weights[day_index] = weight
    # Exclude days below half the rolling median, which indicate an outage or incomplete data.
    complete_days = [
        day_index
        for day_index, volume in per_day.items()
        if 2 * volume
        >= median(
            per_day[d] for d in range(day_index - 14, day_index + 15) if d in per_day
        )
    ]
    daily_mean = fmean(
        [per_day[d] for d in complete_days], [weights[d] for d in complete_days]
    )
    weekday_volume = []
    for weekday in range(7):
        samples = [(per_day[d], weights[d]) for d in complete_days if d % 7 == weekday]
        weekday_volume.append(
            fmean(*zip((daily_mean, _WEEKDAY_PRIOR), *samples, strict=True))
        )
    total_volume = sum(per_hour)
    return weekday_volume, [volume / total_volume for volume in per_hour], total_volume


def _weekday(time_column: str) -> Column:
    return pmod(time_bucket_index(time_column, DAY), 7).cast("int")
