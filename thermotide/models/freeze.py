"""Predict each city's next-day freeze probability."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    date_from_unix_date,
    hour,
    isnotnull,
    lit,
    log,
    rint,
    tanh,
    unix_date,
    when,
)

from thermotide.functions.temperature import is_freeze, is_plausible
from thermotide.functions.time import utc_date
from thermotide.models.linear import LinearModel, fit_logistic
from thermotide.settings import DEFAULT_LIMITS, AlertLimits
from thermotide.sources.files import materialize

_LOOKBACK_DAYS = 7

# Prior weights: the lower the previous day's minimum, the higher the risk.
_PRIOR = LinearModel(
    {
        "low_near": -2.0,
        "low_far": -3.0,
        "mean": 0.0,
        "closing": 0.0,
        "week_low": 0.0,
        "projected_low": 0.0,
        "freeze_share": 0.0,
        "volume": 0.0,
    }
)


def _build_examples(readings: DataFrame, limits: AlertLimits) -> DataFrame:
    """Build lag features for each city and date with readings on both that day and the day before."""
    margin = when(
        is_plausible("temperature"), col("temperature").cast("double") - limits.low
    )
    daily_stats = readings.groupBy(
        "city", unix_date(utc_date("event_time")).alias("day")
    ).agg(
        bool_or(is_freeze("temperature", limits)).alias("froze"),
        count("*").alias("readings"),
        F.min(margin).alias("low"),
        # Round to integer hundredths so that the mean does not depend on summation order.
        (avg(rint(margin * 100)) / 100).alias("mean"),
        F.min(when(hour("event_time") >= 21, margin)).alias("closing"),
    )
    city_window = Window.partitionBy("city").orderBy("day")
    lookback_window = city_window.rangeBetween(-_LOOKBACK_DAYS, -1)

    def lag_by_days(column_name: str, days: int = 1) -> Column:
        return F.max(column_name).over(city_window.rangeBetween(-days, -days))

    def normalize_margin(margin_above_limit: Column, scale: float) -> Column:
        """Scale the margin with tanh, from -1 (far below the limit) to 1 (far above it, or null)."""
        return coalesce(tanh(margin_above_limit / scale), lit(1.0))

    trend = coalesce(lag_by_days("mean") - lag_by_days("mean", 2), lit(0.0))
    return daily_stats.select(
        "city",
        date_from_unix_date("day").alias("event_date"),
        "froze",
        lag_by_days("froze").alias("froze_before"),
        normalize_margin(lag_by_days("low"), 2).alias("low_near"),
        normalize_margin(lag_by_days("low"), 8).alias("low_far"),
        normalize_margin(lag_by_days("mean"), 8).alias("mean"),
        normalize_margin(
            coalesce(lag_by_days("closing"), lag_by_days("mean")), 4
        ).alias("closing"),
        normalize_margin(avg("low").over(lookback_window), 4).alias("week_low"),
        normalize_margin(lag_by_days("low") + trend, 3).alias("projected_low"),
        avg(col("froze").cast("int")).over(lookback_window).alias("freeze_share"),
        log(lag_by_days("readings")).alias("volume"),
    ).filter(isnotnull("froze_before"))


def predict_freeze_risk(
    readings: DataFrame, train_before: date, limits: AlertLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Predict the ``risk`` of a reading below the low limit per city and date from ``train_before``.

    A single logistic regression for all cities uses previous days' margins to the limit as features.
    """
    examples = materialize(_build_examples(readings, limits), "freeze-examples")
    is_training = col("event_date") < lit(train_before.isoformat()).cast("date")
    model = fit_logistic(examples.filter(is_training), "froze", _PRIOR)
    return examples.filter(~is_training).select(
        "city", "event_date", "froze", "froze_before", model.probability().alias("risk")
    )
