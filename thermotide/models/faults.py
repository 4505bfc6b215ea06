"""Detect sensor faults with a classifier trained on labelled readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    hour,
    isnotnull,
    least,
    lit,
    log1p,
    struct,
)

from thermotide.functions.columns import trunc_div
from thermotide.functions.temperature import is_plausible
from thermotide.functions.time import time_literal
from thermotide.models.linear import LinearModel, fit_logistic
from thermotide.operators.lookup import LookupTable
from thermotide.operators.ordered import highest, lowest, with_running_aggregates
from thermotide.operators.quantiles import median_hundredths
from thermotide.sources.files import materialize

# Prior weights: every fault indicator increases the score.
_PRIOR = LinearModel(
    {
        "implausible": 5.0,
        "off_usual": 1.0,
        "far_off_usual": 3.0,
        "jump": 1.0,
        "reads_as_fahrenheit": 2.0,
        "repeats_one": 1.0,
        "repeats_both": 3.0,
    },
    intercept=-4.0,
)


def _with_neighbour_deltas(readings: DataFrame) -> DataFrame:
    """Return each ``value`` and its absolute deltas from the city's previous and next readings."""
    sort_columns = ["event_time", "id"]
    reading_struct = struct(*sort_columns, "value")
    return with_running_aggregates(
        readings.select(
            "city", *sort_columns, col("temperature").cast("double").alias("value")
        ),
        ["city"],
        sort_columns,
        before={"previous": highest(reading_struct)},
        after={"next": lowest(reading_struct)},
    ).selectExpr(
        "city",
        *sort_columns,
        "value",
        "abs(value - previous.value) AS step_in",
        "abs(value - next.value) AS step_out",
    )


def _with_baseline_medians(df: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the median temperature for each row's city and three-hour slot of the day."""
    slot = trunc_div(hour("event_time"), 3).alias("slot")
    medians = readings.groupBy("city", slot).agg(
        (median_hundredths() / 100).alias("usual")
    )
    baseline_lookup = LookupTable(
        materialize(medians, "usual-values"), ["city", "slot"]
    )
    return baseline_lookup.attach_to(
        df.select("*", slot), sample_from=readings.select("city", slot)
    )


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions. Distances are capped at 30 degrees, as more adds no signal."""
    baseline_deviation = expr("abs(value - usual)")

    def to_indicator(condition: Column) -> Column:
        return condition.eqNullSafe(True).cast("double")

    def log_scale(distance: Column) -> Column:
        return log1p(least(coalesce(distance, lit(0.0)), lit(30.0)))

    return {
        "implausible": to_indicator(~is_plausible("value")),
        "off_usual": log_scale(baseline_deviation),
        "far_off_usual": to_indicator(baseline_deviation > 12),
        "jump": log_scale(least("step_in", "step_out")),
        "reads_as_fahrenheit": to_indicator(
            expr("abs((value - 32) / 1.8 - usual)") + 5 < baseline_deviation
        ),
        "repeats_one": to_indicator(expr("step_in = 0 OR step_out = 0")),
        "repeats_both": to_indicator(expr("step_in = 0 AND step_out = 0")),
    }


def score_faults(
    readings: DataFrame, labels: DataFrame, train_before: datetime
) -> DataFrame:
    """Return a fault score in [0, 1] and any label for each reading from ``train_before`` onward.

    The features target spikes, error codes, stuck sensors and incorrect units. The model is trained
    only on labelled readings before ``train_before``.
    """
    is_training = col("event_time") < time_literal(train_before)
    eligible_df = (
        _with_neighbour_deltas(readings)
        .join(labels.select(col("reading_id").alias("id"), "faulty"), "id", "left")
        .filter(~is_training | isnotnull("faulty"))
    )
    examples = materialize(
        _with_baseline_medians(eligible_df, readings).drop("city"), "fault-examples"
    )
    examples = examples.withColumns(_feature_columns())
    model = fit_logistic(examples.filter(is_training), "faulty", _PRIOR)
    return examples.filter(~is_training).select(
        "id", "faulty", model.probability().alias("fault_score")
    )
