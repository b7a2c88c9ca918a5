"""Days-on-therapy metrics by day, patient and episode of care."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    isnotnull,
    least,
    lit,
    stack,
    when,
)

from claimtide.functions.dates import days_inclusive
from claimtide.functions.money import zero_if_null, ratio
from claimtide.operators.intervals import fill_gaps, merge_intervals
from claimtide.settings import DEFAULTS, Settings


def get_covered_ranges(
    therapies: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ``first_day`` and ``last_day`` of each valid therapy, capped at the as-of date.

    A valid therapy has a patient ID and starts on or before its end date. A null end date means it is ongoing.
    """
    return therapies.select(
        "therapy_id",
        "patient_id",
        "service_line",
        col("start_date").alias("first_day"),
        least("end_date", lit(settings.as_of)).alias("last_day"),
    ).filter(isnotnull("patient_id") & (col("first_day") <= col("last_day")))


def compute_daily_census(
    therapies: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count daily active patients and therapies per service line, and patients across all lines.

    After merging each patient's ranges, the number of active ranges equals the distinct patient count.
    A running sum of +1 on each first day and -1 after each last day avoids exploding ranges into days.
    """
    ranges = get_covered_ranges(therapies, settings)
    merged_ranges = merge_intervals(ranges, ["patient_id", "service_line"])
    deltas = (
        _build_census_deltas(ranges, "therapies", col("service_line"))
        .union(_build_census_deltas(merged_ranges, "patients", col("service_line")))
        .union(
            _build_census_deltas(
                merge_intervals(merged_ranges, ["patient_id"]), "all_lines", lit(None)
            )
        )
    )
    metric, delta = col("counted"), col("step")
    daily_deltas = deltas.groupBy("census_date", "service_line").agg(
        *(
            zero_if_null(F.sum(when(metric == name, delta))).alias(name)
            for name in ("patients", "therapies", "all_lines")
        ),
        count_if((metric == "therapies") & (delta > 0)).alias("therapies_started"),
    )
    running_window = Window.partitionBy("service_line").orderBy("census_date")
    running_totals = daily_deltas.select(
        "census_date",
        "service_line",
        F.sum("patients").over(running_window).alias("active_patients"),
        F.sum("therapies").over(running_window).alias("active_therapies"),
        "therapies_started",
        F.sum("all_lines").over(running_window).alias("all_lines_patients"),
    )
    # The all-lines count is computed under the null service line; copy it to every row for that date.
    return (
        fill_gaps(
            running_totals,
            ["service_line"],
            "census_date",
            lit(settings.as_of),
            flows=["therapies_started"],
        )
        .withColumn(
            "all_lines_patients",
            F.max("all_lines_patients").over(Window.partitionBy("census_date")),
        )
        .filter(col("active_therapies") > 0)
    )


def therapy_days(therapies: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarize covered days and coverage gaps per patient and service line, counting overlaps once."""
    return (
        merge_intervals(
            get_covered_ranges(therapies, settings), ["patient_id", "service_line"]
        )
        .groupBy("patient_id", "service_line")
        .agg(
            F.sum("range_count").alias("therapy_count"),
            F.sum(days_inclusive("first_day", "last_day")).alias("therapy_days"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            zero_if_null(F.max("gap_days")).alias("longest_gap_days"),
        )
        .withColumn(
            "covered_share",
            ratio("therapy_days", days_inclusive("first_day", "last_day")),
        )
    )


def build_episodes(
    therapies: DataFrame,
    settings: Settings = DEFAULTS,
    max_gap_days: int = 7,
    restart_days: int = 30,
) -> DataFrame:
    """Group each patient's therapies into episodes of care, splitting on gaps longer than ``max_gap_days``.

    An episode is flagged as a restart if the preceding gap is at most ``restart_days``.
    """
    return merge_intervals(
        get_covered_ranges(therapies, settings), ["patient_id"], max_gap_days
    ).select(
        "patient_id",
        col("span_number").alias("episode_number"),
        col("first_day").alias("episode_start"),
        col("last_day").alias("episode_end"),
        col("range_count").alias("therapy_count"),
        "gap_days",
        (col("gap_days") <= restart_days).eqNullSafe(True).alias("is_restart"),
    )


def _build_census_deltas(
    ranges: DataFrame, metric: str, service_line: Column
) -> DataFrame:
    events = stack(lit(2), col("first_day"), lit(1), date_add("last_day", 1), lit(-1))
    return ranges.select(
        lit(metric).alias("counted"),
        service_line.alias("service_line"),
        events.alias("census_date", "step"),
    )
