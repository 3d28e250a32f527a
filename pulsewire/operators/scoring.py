"""Unsupervised scores and forecasts over reactions.

``bot_scores`` rates each user as a likely automated sender from volume and
timing regularity; ``volume_forecast`` predicts next-hour volume per emoji.
Per-user features are built with Spark aggregations; only the per-emoji
hourly series (one row per hour of history) is smoothed in pandas.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewire.functions.times import floor_time, micros_between
from pulsewire.operators.ordered import time_bucket, with_neighbors
from pulsewire.sources.store import materialize

# A human rarely sends two reactions less than this many microseconds apart.
FAST_GAP_US = 1_000_000


def bot_scores(reactions: DataFrame, min_reactions: int = 50, threshold: float = 3.5) -> DataFrame:
    """Per user: volume, gap regularity, share of sub-second gaps and a bot score.

    ``volume_z`` is a robust z-score of log10(records) against all users
    (median and median absolute deviation). ``score`` adds the volume z-score
    (when positive), three times the share of sub-second gaps and the
    regularity ``1 - min(gap_cv, 1)``. Users with at least ``min_reactions``
    records and a score of at least ``threshold`` are ``likely_bot``.
    """
    arrivals = (
        reactions.where(F.col("user_id").isNotNull() & F.col("received_at").isNotNull())
        .groupBy("user_id", "received_at")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    gaps = with_neighbors(arrivals, ["user_id"], "received_at", time_bucket("received_at", "1 hour"), next_=None)
    gaps = gaps.withColumn("gap_us", micros_between("received_at", "prev"))
    # One row per user, read three times below (median, spread, scores): computed once.
    volume = materialize(
        gaps.groupBy("user_id").agg(
            F.sum("n").alias("reactions"),
            (F.avg("gap_us") / 1e6).alias("mean_gap_s"),
            (F.stddev_pop("gap_us") / F.avg("gap_us")).alias("gap_cv"),
            (F.count_if(F.col("gap_us") < FAST_GAP_US) / F.greatest(F.count("gap_us"), F.lit(1))).alias(
                "fast_share"
            ),
        )
    )
    logn = F.log10(F.col("reactions"))
    med = volume.select(F.percentile_approx(F.log10("reactions"), 0.5, 10000)).scalar()
    mad = (
        volume.select(F.abs(F.log10("reactions") - med).alias("d"))
        .select(F.percentile_approx("d", 0.5, 10000))
        .scalar()
    )
    z = (logn - med) / F.greatest(mad * 1.4826, F.lit(1e-9))
    scored = volume.withColumn("volume_z", z)
    regular = 1 - F.least(F.coalesce(F.col("gap_cv"), F.lit(1.0)), F.lit(1.0))
    score = F.greatest(F.col("volume_z"), F.lit(0.0)) + 3 * F.coalesce(F.col("fast_share"), F.lit(0.0)) + regular
    return scored.select(
        "user_id",
        "reactions",
        "mean_gap_s",
        "gap_cv",
        "fast_share",
        "volume_z",
        score.alias("score"),
        ((F.col("reactions") >= min_reactions) & (score >= threshold)).alias("likely_bot"),
    )


def holt_forecaster(alpha: float = 0.5, beta: float = 0.3):
    """A per-emoji pandas function: Holt's linear smoothing of the hourly series.

    The group holds the emoji's count for every hour of the series, in any
    order. It returns the next-hour forecast and the mean absolute
    one-step-ahead error over the series. Built as a closure so that executors
    receive the whole function, not a reference to this module.
    """

    def forecast_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hour_start")
        series = pdf["n"].to_numpy(dtype=float)
        level, trend, errors = float(series[0]), 0.0, []
        for x in series[1:]:
            errors.append(abs(x - (level + trend)))
            new_level = alpha * x + (1 - alpha) * (level + trend)
            trend = beta * (new_level - level) + (1 - beta) * trend
            level = new_level
        last = pdf["hour_start"].iloc[-1]
        return pd.DataFrame(
            {
                "emoji_type": [pdf["emoji_type"].iloc[0]],
                "last_hour": [last],
                "forecast_hour": [last + 3_600_000_000],
                "last_count": [int(series[-1])],
                "forecast": [max(level + trend, 0.0)],
                "mae_1h": [float(np.mean(errors)) if errors else float("nan")],
                "hours": [len(series)],
            }
        )

    return forecast_group


def volume_forecast(reactions: DataFrame) -> DataFrame:
    """Next-hour records per emoji from its hourly series over the whole history.

    The series runs over the UTC hours that hold any reaction, in time order,
    with 0 for an emoji without reactions in such an hour; long idle stretches
    of the service therefore cost nothing. Spark builds the (hour, emoji) grid
    by expanding each emoji over the list of those hours, and counts; pandas
    only runs the recurrence per emoji.
    """
    timed = reactions.where(F.col("event_time").isNotNull() & F.col("emoji_type").isNotNull())
    hourly = materialize(
        timed.groupBy(floor_time("event_time", "1 hour").alias("hour_start"), "emoji_type").agg(
            F.count(F.lit(1)).alias("n")
        )
    )
    hours = hourly.select(F.collect_set("hour_start")).scalar()
    grid = hourly.select("emoji_type").distinct().select("emoji_type", F.explode(hours).alias("hour_start"))
    series = grid.join(hourly, ["emoji_type", "hour_start"], "left").select(
        "emoji_type", "hour_start", F.coalesce(F.col("n"), F.lit(0)).alias("n")
    )
    # Hours pass through pandas as microseconds: its own times end in 2262.
    forecast = series.withColumn("hour_start", F.unix_micros("hour_start")).groupBy("emoji_type").applyInPandas(
        holt_forecaster(),
        "emoji_type string, last_hour bigint, forecast_hour bigint, last_count bigint, "
        "forecast double, mae_1h double, hours bigint",
    )
    return forecast.withColumns({c: F.timestamp_micros(c) for c in ("last_hour", "forecast_hour")})
