"""Entry points for the streaming jobs.

Each job resumes from its checkpoint in ``target``, processes all available data and returns its output
table. If ``every`` is set, the job runs continuously and polls for new files at that trigger interval.
The table is published in the ``live`` namespace after each micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession

from claimtide.functions.codes import cast_ids_to_string
from claimtide.settings import DEFAULTS, Settings
from claimtide.sources.catalog import resolve_target
from claimtide.sources.schemas import CLAIM_EXPORT_LINES, RAW_DENIALS
from claimtide.sources.tables import stream_table
from claimtide.staging.models import CLAIMS, DENIALS, PAYMENTS, StagingModel
from claimtide.streaming import claims, matching, totals
from claimtide.streaming.runner import LiveTable, maintain_totals


def stream_ar_aging(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> DataFrame:
    """Update accounts receivable aging as claim versions arrive, without waiting for the nightly build."""
    claim_versions = _read_cleaned_stream(spark, source, CLAIMS)
    return cast_ids_to_string(
        claims.maintain_aging(
            claim_versions, _make_live_table(spark, target, "ar_aging", every), settings
        )
    )


def stream_unanswered_claims(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> DataFrame:
    """Track claims that need follow-up because the payer did not respond within 45 days of first submission."""
    claim_versions = _read_cleaned_stream(spark, source, CLAIMS)
    return cast_ids_to_string(
        claims.maintain_follow_ups(
            claim_versions,
            _make_live_table(spark, target, "unanswered_claims", every),
            settings,
        )
    )


def stream_export_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert export lines into the table of current branch claims as files arrive."""
    export_lines = stream_table(spark, source, CLAIM_EXPORT_LINES)
    return claims.upsert_branch_claims(
        export_lines, _make_live_table(spark, target, "branch_claims", every)
    )


def stream_cash_postings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily cash totals. A late-arriving payment updates the total for its posting date."""
    daily_cash = totals.aggregate_daily_cash(
        _read_cleaned_stream(spark, source, PAYMENTS)
    )
    return maintain_totals(
        daily_cash, _make_live_table(spark, target, "cash_postings", every)
    )


def stream_denial_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain rolling seven-day denial counts and amounts for the denial dashboard."""
    rolling_counts = totals.count_rolling_denials(
        stream_table(spark, source, RAW_DENIALS)
    )
    return maintain_totals(
        rolling_counts, _make_live_table(spark, target, "denial_counts", every)
    )


def stream_denial_claim_match(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join denials to their corresponding claim updates, regardless of arrival order."""
    matches = matching.match_denials_to_updates(
        _read_cleaned_stream(spark, source, DENIALS),
        _read_cleaned_stream(spark, source, CLAIMS),
    )
    return matching.append_matches(
        cast_ids_to_string(matches),
        _make_live_table(spark, target, "denial_matches", every),
    )


def _read_cleaned_stream(
    spark: SparkSession, source: str, model: StagingModel
) -> DataFrame:
    return model.clean(stream_table(spark, source, model.table))


def _make_live_table(
    spark: SparkSession, target: str | None, name: str, every: str | None
) -> LiveTable:
    return LiveTable(resolve_target(spark, target), name, every)
