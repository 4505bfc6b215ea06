"""Forecast each city's temperature a few hours ahead."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    isnotnull,
    lead,
    lit,
    pmod,
    row_number,
    shiftright,
    sort_array,
    when,
)

from thermotide.functions.columns import clamp
from thermotide.functions.temperature import to_hundredths, is_plausible
from thermotide.functions.time import epoch_hour, hour_start, time_literal
from thermotide.models.linear import LinearModel, fit_linear
from thermotide.operators.lookup import find_skewed_keys
from thermotide.operators.ordered import repartition_by_keys
from thermotide.operators.quantiles import median_hundredths
from thermotide.sources.files import materialize

_LOOKBACK_DAYS = 7
# Changes beyond this many degrees are sensor faults rather than weather.
_MAX_DELTA = 12.0
# Hours with a residual of at least this many degrees are excluded from training.
_MAX_RESIDUAL = 4.0

# Prior weights: predict the change seen over the same hours on previous days.
_PRIOR = LinearModel(
    {"usual_step": 0.5, "usual_rise": 0.5, "anomaly": 0.0, "blip": 0.0, "drift": 0.0}
)


def _array_median(column_name: str) -> Column:
    """Return the median of a small array, or null if it is empty."""
    sorted_values = sort_array(column_name)
    size = F.size(column_name)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def _clamped_feature(sql: str) -> Column:
    return coalesce(clamp(expr(sql), -_MAX_DELTA, _MAX_DELTA), lit(0.0))


def _compute_hourly_medians(readings: DataFrame) -> DataFrame:
    """Compute the ``actual`` median per city and ``hour``, in bounded-size partitions keyed by city.

    Skewed cities are pre-aggregated to one median per hour, which passes through unchanged. Other
    readings are shuffled once, for both the medians and all downstream windows.
    """
    row_count = readings.count()
    keys = ["city", "hour"]
    keyed_df = readings.select(
        "city", epoch_hour("event_time").alias("hour"), "temperature"
    )
    values_df = keyed_df.select(
        *keys, to_hundredths("temperature").cast("double").alias("value")
    )
    if (skewed_cities := find_skewed_keys(readings, ["city"], row_count)) is not None:
        preaggregated_df = (
            keyed_df.join(skewed_cities, "city", "semi")
            .groupBy(*keys)
            .agg(median_hundredths())
        )
        values_df = values_df.join(skewed_cities, "city", "anti").union(
            preaggregated_df
        )

    value_window = Window.partitionBy(*keys).orderBy(asc_nulls_last("value"))
    unbounded_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        repartition_by_keys(values_df, ["city"], row_count)
        .withColumns(
            {
                "rank": row_number().over(value_window),
                "size": count("value").over(unbounded_window),
                "above": lead("value").over(value_window),
            }
        )
        .filter("rank = greatest((size + 1) div 2, 1)")
        .selectExpr(
            *keys, "if(size % 2 = 1, value, (value + above) / 2) / 100 AS actual"
        )
    )


def _build_examples(readings: DataFrame, hours_ahead: int) -> DataFrame:
    """Build point-in-time features for each city and ``hour`` with a value ``hours_ahead`` earlier.

    The windows operate on one row per city and hour and look back at most a week.
    """
    hourly_medians = _compute_hourly_medians(readings)
    city_window = Window.partitionBy("city").orderBy("hour")
    last_known_window = city_window.rangeBetween(-hours_ahead, -hours_ahead)
    recent_window = city_window.rangeBetween(-hours_ahead - 3, -hours_ahead - 1)
    older_window = city_window.rangeBetween(-hours_ahead - 12, -hours_ahead - 4)
    seasonal_window = (
        Window.partitionBy("city", pmod("hour", lit(24)))
        .orderBy("hour")
        .rangeBetween(-24 * _LOOKBACK_DAYS, -24)
    )
    plausible_actual = when(is_plausible("actual"), col("actual"))
    return (
        hourly_medians.withColumn("last_known", F.max("actual").over(last_known_window))
        .withColumn("step", expr("actual - last_known"))
        .withColumns(
            {
                "values": collect_list(plausible_actual).over(seasonal_window),
                "steps": collect_list("step").over(seasonal_window),
            }
        )
        .withColumns(
            {"usual": _array_median("values"), "usual_step": _array_median("steps")}
        )
        .withColumn("surprise", plausible_actual - col("usual"))
        .withColumns(
            {
                "usual_before": F.max("usual").over(last_known_window),
                "anomaly": F.max("surprise").over(last_known_window),
                "recent_anomaly": avg("surprise").over(recent_window),
                "older_anomaly": avg("surprise").over(older_window),
            }
        )
        .filter(isnotnull("last_known"))
        .select(
            "city",
            "hour",
            "actual",
            "last_known",
            "step",
            _clamped_feature("coalesce(usual_step, usual - usual_before)").alias(
                "usual_step"
            ),
            _clamped_feature("coalesce(usual - usual_before, usual_step)").alias(
                "usual_rise"
            ),
            _clamped_feature("anomaly").alias("anomaly"),
            _clamped_feature("anomaly - recent_anomaly").alias("blip"),
            _clamped_feature("recent_anomaly - older_anomaly").alias("drift"),
        )
    )


def forecast_hourly_medians(
    readings: DataFrame, train_before: datetime, hours_ahead: int = 3
) -> DataFrame:
    """Return forecast and actual hourly medians from ``train_before`` onward.

    A single model for all cities predicts the change since the last known hour from the city's
    typical change and its recent anomalies. Training data ends at the first forecast's origin to
    avoid leaking future data into the weights.
    """
    if not 1 <= hours_ahead <= 24:
        raise ValueError("forecasts reach from 1 to 24 hours ahead")
    examples = materialize(_build_examples(readings, hours_ahead), "forecast-examples")
    first_forecast_hour = epoch_hour(time_literal(train_before))
    residual = expr("greatest(abs(step - usual_step), abs(blip), abs(drift))")
    is_training = col("hour") <= first_forecast_hour - hours_ahead
    training_df = examples.filter(is_training & (residual < _MAX_RESIDUAL))
    model = fit_linear(training_df, "step", _PRIOR)
    return examples.filter(col("hour") >= first_forecast_hour).select(
        "city",
        hour_start("hour").alias("hour_start"),
        "actual",
        "last_known",
        (col("last_known") + model.prediction()).alias("forecast"),
    )
