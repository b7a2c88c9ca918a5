"""Weekly cash forecast per payer."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    date_add,
    explode,
    floor,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from claimtide.functions.dates import days_between
from claimtide.functions.money import zero_if_null, rounded_score, total

# Weight of the mean in the blended forecast; the median gets the remainder.
_MEAN_SHARE = 0.25


def forecast_weekly_cash(
    payments: DataFrame,
    start_date: date,
    horizon_weeks: int = 4,
    half_life_weeks: float = 13,
) -> DataFrame:
    """Forecast ``horizon_weeks`` weeks from ``start_date`` for each payer with earlier payments.

    The history covers every week since the payer's first payment, with missing weeks zero-filled and
    weights that halve every ``half_life_weeks``. Weekly cash is volatile, so the forecast is mostly
    the weighted median. Blending in the weighted mean accounts for payers that pay only intermittently.
    Cash posted during the forecast horizon is returned as ``actual_cash`` and does not affect the forecast.
    """
    week, cash = col("week"), col("cash")
    payer_history = (
        payments.dropna(subset=["payer_id", "posted_date"])
        .select("payment_id", "payer_id", "posted_date", "payment_amount")
        .distinct()
        .groupBy(
            "payer_id",
            floor(days_between(start_date, "posted_date") / 7)
            .cast("int")
            .alias("week"),
        )
        .agg(total("payment_amount").alias("cash"))
        .groupBy("payer_id")
        .agg(
            F.min(week).alias("since"),
            map_from_entries(collect_list(struct(week, cash))).alias("cash_by_week"),
        )
        .filter(col("since") < 0)
    )

    def get_weekly_cash(week_offset: Column) -> Column:
        return zero_if_null(try_element_at("cash_by_week", week_offset))

    weight = F.pow(0.5, -week / half_life_weeks)
    payer_window = Window.partitionBy("payer_id")
    median = F.min(when(col("share_up_to") >= 0.5, cash))
    mean = F.sum(weight * cash) / F.sum(weight)
    payer_forecasts = (
        payer_history.withColumn("week", explode(sequence("since", lit(-1))))
        .select("payer_id", week, get_weekly_cash(week).cast("double").alias("cash"))
        .withColumn(
            "share_up_to",
            F.sum(weight).over(payer_window.orderBy(cash, week))
            / F.sum(weight).over(payer_window),
        )
        .groupBy("payer_id")
        .agg(
            rounded_score(median + _MEAN_SHARE * (mean - median), 2).alias(
                "forecast_cash"
            )
        )
    )
    return (
        payer_history.join(payer_forecasts, "payer_id")
        .withColumn("week", explode(sequence(lit(0), lit(horizon_weeks - 1))))
        .select(
            "payer_id",
            date_add(lit(start_date), week * 7).alias("week_start"),
            get_weekly_cash(week).alias("actual_cash"),
            get_weekly_cash(lit(-1)).alias("last_week_cash"),
            "forecast_cash",
        )
    )


def quality(forecast: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error over payer-weeks for the forecast and a baseline that repeats the last week."""
    actual = col("actual_cash").cast("double")
    metrics = forecast.agg(
        count("*").alias("held_out_rows"),
        avg(F.abs(actual - col("forecast_cash"))).alias("mean_absolute_error"),
        avg(F.abs(actual - col("last_week_cash"))).alias("baseline_error"),
    )
    return metrics.first().asDict()
