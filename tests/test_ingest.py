"""Tests for file ingestion and incremental merges. All claim lines, valid and malformed, are synthetic."""

from bisect import bisect
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from claimtide import Settings
from claimtide.functions.codes import cast_ids_to_string
from claimtide.ingest import exports, jobs, lookups
from claimtide.ingest.merge import ClaimTable, Delivery, merge_deliveries
from claimtide.operators.scans import HOT_KEY_THRESHOLD_CONF
from claimtide.sources.catalog import BLOCK
from claimtide.sources.schemas import (
    CLAIM_EXPORT_LINES,
    CLAIM_FIELDS,
    DENIAL_REASONS,
    ICD_CODES,
    RAW_CLAIMS,
)
from claimtide.sources.storage import GrowingTable, PartitionedTable
from claimtide.staging import Staged
from tests.support import (
    assert_matches_sql,
    collect_as_dict,
    session_conf,
    stop_on_call,
)

REASONS_HEADER = ",".join(DENIAL_REASONS.columns)


def line(**fields):
    return "|".join({"claim_id": "1", **fields}.get(name, "") for name in CLAIM_FIELDS)


def parse_export_lines(spark, lines):
    rows = [(line_id, "branch.txt", text) for line_id, text in enumerate(lines)]
    return exports.parse_lines(spark.createDataFrame(rows, CLAIM_EXPORT_LINES.schema))


def test_reject_reason_is_first_validation_error(spark):
    bad_dates = (
        "2025-02-29",
        "2025-1-05",
        "2025",
        "0000-01-01",
        "2025-01-05\t",
        "2025-01-05\n",
        "2025-01-05 10:00:00",
    )
    bad_amounts = (
        "1,200.00",
        "1e3",
        "+1",
        ".5",
        "5.",
        "٣",
        "9999999999.995",
        "-10000000000",
        "9" * 60,
    )
    bad_timestamps = [
        "2025-01-05" + time
        for time in ("", "T10:00:00", " 24:00:00", " 23:59:60", " 10:00:00.5")
    ]
    expected = {
        line(): None,
        line(
            payer_name='"stray',
            paid_date="2024-02-29",
            created_at=" 2025-03-09 02:30:00 ",
        ): None,
        "": "FIELD_COUNT",
        line(payer_name='"a|b"'): "FIELD_COUNT",
        line(claim_id="  ", paid_date="never"): "MISSING_KEY",
        line(posted_date="never", billed_amount="n/a"): "BAD_DATE",
        line(paid_amount="n/a", created_at="never"): "BAD_AMOUNT",
        **{line(service_date=text): "BAD_DATE" for text in bad_dates},
        **{line(allowed_amount=text): "BAD_AMOUNT" for text in bad_amounts},
        **{line(updated_at=text): "BAD_TIMESTAMP" for text in bad_timestamps},
    }
    rows = parse_export_lines(spark, ["|".join(CLAIM_FIELDS), *expected]).collect()
    assert {row.line_text: row.reject_reason for row in rows} == expected
    assert all(
        row[name] is None for row in rows if row.reject_reason for name in CLAIM_FIELDS
    )


def test_amounts_round_half_away_from_zero_and_ids_stay_strings(spark):
    amounts = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "0" * 50 + "7": Decimal(7),
        "0.00" + "4" * 60: Decimal(0),
        "9999999999.994": Decimal("9999999999.99"),
    }
    expected = {
        line(claim_id=" 007a ", billed_amount=text): ("007a", amount)
        for text, amount in amounts.items()
    }
    assert (
        collect_as_dict(
            parse_export_lines(spark, expected),
            "line_text",
            "claim_id",
            "billed_amount",
        )
        == expected
    )


def test_ingest_is_idempotent_across_reruns_and_interruptions(
    spark, source, target, monkeypatch
):
    lines = dict(line_id=1, line_text=line()), dict(line_id=2, line_text="cut")
    source.deliver(CLAIM_EXPORT_LINES, *lines, file_name="a")
    with stop_on_call(monkeypatch, GrowingTable, "append", 2):
        jobs.claim_export_ingest(spark, source.path, target)
    jobs.claim_export_ingest(spark, source.path, target)
    source.deliver(CLAIM_EXPORT_LINES, dict(line_id=3, line_text=line()), file_name="b")
    loaded_df = jobs.claim_export_ingest(spark, source.path, target)
    assert collect_as_dict(loaded_df, "line_id", "reject_reason") == {
        1: None,
        2: "FIELD_COUNT",
        3: None,
    }
    assert collect_as_dict(
        GrowingTable(spark, f"{target}/loaded/branch_quarantine").read(),
        "line_id",
        "line_text",
    ) == {2: "cut"}


def test_line_ids_preserve_order_across_file_splits(spark, tmp_path, target):
    (tmp_path / "inbox").mkdir()
    for file_number, line_count in ((1, 400), (2, 3)):
        (tmp_path / "inbox" / f"{file_number}.txt").write_text(
            "".join(f"{file_number}{n + 1:010}\r\n" for n in range(line_count))
        )
    with session_conf(
        spark,
        {"spark.sql.files.maxPartitionBytes": "500", HOT_KEY_THRESHOLD_CONF: "100"},
    ):
        rows = exports.read_export_files(spark, f"{tmp_path}/inbox", target).collect()
    assert len(rows) == 403
    assert all(row.line_text == str(row.line_id) for row in rows)


def test_files_with_same_name_load_once_without_scanning_other_files_rows(
    spark, source, target, tmp_path
):
    def ingest_branch(branch):
        return jobs.claim_export_ingest(
            spark, source.path, target, files=str(tmp_path / branch)
        )

    for branch in ("west side", "east"):
        (tmp_path / branch).mkdir()
        (tmp_path / branch / "2025-12.txt").write_text(
            f"{'|'.join(CLAIM_FIELDS)}\n{line(claim_id=branch)}\ncut\n"
        )
    ingest_branch("west side")
    # Temporarily corrupt the first load's Parquet files so that any attempt to read them fails.
    table_paths = [
        f"{target}/loaded/branch_claims",
        f"{target}/loaded/branch_quarantine",
    ]
    backups = {
        file: file.read_bytes()
        for table_path in table_paths
        for file in Path(table_path).glob("*/*.parquet")
    }
    for file in backups:
        file.write_bytes(b"garbled")
    for _ in range(2):
        lines_df = exports.read_export_files(
            spark, f"{tmp_path}/east", f"{target}/loaded/branch_files"
        )
        exports.load_lines(lines_df, *table_paths)
    for file, content in backups.items():
        file.write_bytes(content)
    expected = {
        10_000_000_002: "west side",
        10_000_000_003: None,
        20_000_000_002: "east",
        20_000_000_003: None,
    }
    assert (
        backups
        and collect_as_dict(ingest_branch("west side"), "line_id", "claim_id")
        == expected
    )
    assert (
        spark.table("loaded.branch_claims").count()
        == spark.table("loaded.branch_quarantine").count()
        == 2
    )


def test_csv_round_trip_preserves_all_values(spark, source, target):
    values = [
        None,
        "",
        " ",
        "  padded ",
        "a,b",
        '"',
        '""',
        'say "x"',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
    ]
    values += [
        "\t",
        "007",
        "null",
        "\\N",
        "#note",
        "é漢😀",
        "\ufeffmark",
        "\0",
        "icd_code",
        "x" * 40_000,
    ]
    source.deliver(
        ICD_CODES,
        *(
            dict(icd_code=text, parent_code=text, description=text)
            for text in values[1:]
        ),
    )
    reasons = (
        dict(denial_reason_code=f"0{index}", description=text)
        for index, text in enumerate(values)
    )
    source.deliver(
        DENIAL_REASONS, *reasons, dict(denial_reason_code="zero", appeal_window_days=0)
    )
    jobs.reference_data_load(spark, source.path, target)
    assert_matches_sql(
        jobs.reference_data_load(spark, source.path, target),
        source.path,
        "reference_data_load",
    )
    assert spark.table("lookup.denial_reasons").count() == len(values) + 1


def test_lookup_csv_accepts_spreadsheet_export(spark, tmp_path):
    text = f'\ufeff{REASONS_HEADER}\r\nDR-1,"Late, again","",\r\n'
    (tmp_path / "denial_reasons.csv").write_bytes(text.encode())
    assert lookups.read_lookup_csv(spark, str(tmp_path), DENIAL_REASONS).collect() == [
        ("DR-1", "Late, again", "", None)
    ]


@pytest.mark.parametrize(
    "text", ["code,text,group,days\nDR-1,a,b,30\n", f"{REASONS_HEADER}\na,b,c,soon\n"]
)
def test_lookup_csv_rejects_invalid_header_or_value(spark, tmp_path, text):
    (tmp_path / "denial_reasons.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        lookups.read_lookup_csv(spark, str(tmp_path), DENIAL_REASONS).collect()


def test_interrupted_out_of_order_merge_matches_full_rebuild(
    spark, messy, target, monkeypatch
):
    summer_delivery = Delivery(date(2025, 6, 1), date(2025, 10, 15))
    deliveries = [
        Delivery(date(2025, 10, 1)),
        summer_delivery,
        Delivery(last_day=date(2025, 5, 31)),
        summer_delivery,
    ]
    with stop_on_call(monkeypatch, PartitionedTable, "replace", 3):
        jobs.claims_incremental_merge(spark, messy, target, deliveries=deliveries)
    merged_df = jobs.claims_incremental_merge(
        spark, messy, target, deliveries=deliveries
    )
    assert_matches_sql(merged_df, messy, "claims_incremental_merge")
    assert (
        PartitionedTable(spark, f"{target}/loaded/current_claims", BLOCK)
        .labels()
        .count(summer_delivery.label)
        == 1
    )


def test_merge_in_later_month_does_not_reprocess_history(spark, messy, target):
    for as_of in (date(2025, 10, 20), date(2025, 12, 31), date(2026, 1, 31)):
        merged_df = jobs.claims_incremental_merge(
            spark, messy, target, Settings(as_of=as_of)
        )
    assert_matches_sql(merged_df, messy, "claims_incremental_merge")
    labels = PartitionedTable(spark, f"{target}/loaded/current_claims", BLOCK).labels()
    closed_periods = [label[:7] for label in labels if not label.endswith("open")]
    assert closed_periods == ["initial", "2025-09", "2025-10", "2025-11", "2025-12"]


def test_initial_load_includes_rows_with_null_load_date(spark, source, target):
    source.deliver(
        RAW_CLAIMS,
        dict(claim_id=1, load_date=None),
        dict(claim_id=2, load_date="2025-11-30"),
    )
    merged_df = jobs.claims_incremental_merge(spark, source.path, target)
    assert collect_as_dict(merged_df, "claim_id", "first_load_date") == {
        "1": None,
        "2": date(2025, 11, 30),
    }


def test_daily_merge_rewrites_only_affected_partitions(spark, sample_data, target):
    source_dir = str(sample_data / "sf0.1")
    load_date = date(2025, 12, 15)
    versions_df = Staged(spark, source_dir).claim_versions
    old_partitions = merge_deliveries(
        versions_df, [Delivery(last_day=date(2025, 12, 14))], target
    ).partitions()
    table = merge_deliveries(versions_df, [Delivery(load_date, load_date)], target)
    rewritten = {
        int(partition)
        for partition, path in table.partitions().items()
        if old_partitions.get(partition) != path
    }
    lower_bounds = sorted(map(int, table.partitions()))
    incoming_ids = [
        row.claim_id
        for row in versions_df.filter(f"load_date = '{load_date}'")
        .select("claim_id")
        .collect()
    ]
    assert rewritten == {
        lower_bounds[bisect(lower_bounds, claim_id) - 1] for claim_id in incoming_ids
    }
    assert table.read(rewritten).count() < 0.6 * table.read().count()
    merge_deliveries(versions_df, [Delivery(load_date)], target)
    assert_matches_sql(
        cast_ids_to_string(table.read().drop(BLOCK)),
        source_dir,
        "claims_incremental_merge",
    )


def test_partitions_split_as_table_grows_with_mixed_id_formats(spark, target):
    ids_df = spark.range(12_000).selectExpr(
        "if(id % 3 = 0, concat('B-', id), string(id - 500)) AS claim_id", "id"
    )
    table = ClaimTable(spark, target, ids_df.schema)
    partition_counts = []
    for predicate in ("id % 10 = 0", "id < 8000", "id > 7000"):
        table.merge(ids_df.filter(predicate), lambda df: df.distinct(), "load")
        partition_counts.append(len(table.partitions()))
    assert (
        partition_counts == sorted(set(partition_counts)) and partition_counts[-1] < 30
    )
    assert sorted(row.id for row in table.read().collect()) == list(range(12_000))
