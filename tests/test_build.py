"""Tests for the scheduled builds and the CLI."""

import pytest
from pyspark.sql.functions import col

from claimtide.cli import get_all_jobs, main
from claimtide.plans import jobs
from claimtide.plans.build import read_latest_test_results
from claimtide.sources.catalog import read_published
from claimtide.sources.schemas import (
    DENIAL_REASONS,
    ICD_CODES,
    RAW_CLAIMS,
    RAW_DENIALS,
    RAW_PATIENTS,
)
from claimtide.sources.storage import SnapshotTable
from claimtide.staging import Staged
from tests.support import (
    assert_documented,
    assert_matches_sql,
    assert_same_rows,
    collect_as_dict,
    run_sql,
    stop_on_call,
)


def test_interrupted_build_completes_on_rerun(
    spark, messy, target, monkeypatch, caplog
):
    with stop_on_call(monkeypatch, SnapshotTable, "replace", 3, after=True):
        jobs.revenue_cycle_build(spark, messy, target)
    assert_matches_sql(
        jobs.revenue_cycle_build(spark, messy, target), messy, "revenue_cycle_build"
    )
    assert_matches_sql(
        spark.table("mart_rcm.mart_ar_aging").drop("_built_at"), messy, "mart_ar_aging"
    )
    assert_matches_sql(
        read_latest_test_results(spark, target), messy, "mart_test_suite"
    )
    assert "mart_ar_aging failed unique on aging_id" in caplog.text


def test_warehouse_matches_sql_and_data_tests_run_without_rebuild(
    spark, sample_data, target
):
    source_dir = str(sample_data / "sf0.001")
    manifest_df = jobs.warehouse_build(spark, source_dir, target)
    assert_matches_sql(manifest_df, source_dir, "warehouse_build")
    for layer, name, *_ in [*manifest_df.collect(), ("audit", "test_results")]:
        assert_documented(spark, f"{layer}.{name}")
    test_only_args = [
        "build",
        "--source",
        source_dir,
        "--target",
        target,
        "--layer",
        "tests",
    ]
    assert (main(test_only_args), main([*test_only_args, "--strict"])) == (0, 1)
    assert SnapshotTable(spark, f"{target}/mart_rcm/mart_ar_aging").labels() == [
        "build"
    ]


def test_every_model_can_be_queried_by_its_documented_name(spark, messy, target):
    data_dictionary = jobs.warehouse_catalog(spark, messy, target).collect()
    qualified_names = {
        row.model: f"{row.namespace}.{row.relation_name}" for row in data_dictionary
    }
    assert len(set(qualified_names.values())) == 15
    assert all(row.relation_comment and row.column_comment for row in data_dictionary)
    for model, name in qualified_names.items():
        columns, expected = run_sql(
            messy,
            f"FROM {model}" if name.startswith("lookup.") else f"FROM {{{model}}}",
        )
        entries = [row for row in data_dictionary if row.model == model]
        assert [(row.column_name, row.row_count) for row in entries] == [
            (column, len(expected)) for column in columns
        ]
        assert_same_rows(
            spark.newSession().table(name).select(columns).collect(), expected
        )
        keys = {
            tuple(value for value, column in zip(row, entries) if column.in_key)
            for row in expected
        }
        assert len(keys) == (1 if model == "stg_denials" else len(expected))
    assert_same_rows(
        jobs.warehouse_catalog(spark, messy, target).collect(), data_dictionary
    )


def test_build_loads_lookups_from_csv_files(spark, source, target, tmp_path):
    for table, row in (
        (ICD_CODES, "E11,,Diabetes,false"),
        (DENIAL_REASONS, "DR-1,Late,ADMINISTRATIVE,30"),
    ):
        (tmp_path / f"{table.name}.csv").write_text(
            f"{','.join(table.columns)}\n{row}\n"
        )
    main(
        [
            "build",
            "--source",
            source.path,
            "--target",
            target,
            "--layer",
            "lookup",
            "--files",
            str(tmp_path),
        ]
    )
    assert collect_as_dict(
        spark.table("lookup.denial_reasons"), "description", "appeal_window_days"
    ) == {"Late": 30}


def test_build_runs_only_selected_layer(spark, messy, target):
    assert collect_as_dict(
        jobs.revenue_cycle_build(spark, messy, target, layers=["lookup"]),
        "relation_name",
        "layer",
    ) == {
        "icd_codes": "lookup",
        "denial_reasons": "lookup",
    }
    with pytest.raises(FileNotFoundError):
        read_published(spark, target, "mart_rcm", "mart_ar_aging")
    with pytest.raises(ValueError, match="Unknown layers"):
        jobs.revenue_cycle_build(spark, messy, target, layers=["marts"])


def test_string_typed_catalog_tables_build_same_marts(spark, messy, target):
    spark.sql("CREATE NAMESPACE landing")
    for table in (RAW_CLAIMS, RAW_DENIALS, RAW_PATIENTS):
        string_columns = [col(name).cast("string") for name in table.columns]
        Staged(spark, messy).raw(table).select(string_columns).write.saveAsTable(
            f"landing.{table.name}"
        )
    jobs.revenue_cycle_build(
        spark, "catalog:landing", target, layers=["staging", "mart_rcm"]
    )
    assert_matches_sql(
        spark.table("staging.stg_claims").drop("_loaded_at"), messy, "stg_claims"
    )
    for mart in ("mart_ar_aging", "mart_denial_summary"):
        assert_matches_sql(read_published(spark, target, "mart_rcm", mart), messy, mart)


def test_cli_lists_every_job_with_description(capsys):
    assert main(["list"]) == 0
    listed_jobs = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in listed_jobs] == list(get_all_jobs())


def test_cli_passes_settings_and_writes_output(spark, source, tmp_path):
    source.deliver(
        RAW_CLAIMS,
        dict(claim_id=1, payer_name="Acme", billed_date="2025-01-01", billed_amount=5),
    )
    settings_args = ["--as-of", "2025-01-09", "--bucket-bounds", "7,14"]
    output_args = ["--output", str(tmp_path / "sheet"), "--format", "csv"]
    assert (
        main(
            [
                "run",
                "ar_aging_pivot",
                "--source",
                source.path,
                *settings_args,
                *output_args,
            ]
        )
        == 0
    )
    (csv_file,) = (tmp_path / "sheet").glob("*.csv")
    assert (
        csv_file.read_text()
        == "payer_name,bucket_0_7,bucket_8_14,bucket_14_plus,total_ar\nAcme,0.00,5.00,0.00,5.00\n"
    )


@pytest.mark.parametrize(
    ("option", "message"),
    [
        (["--every", "1 minute"], "takes no --every"),
        (["--bucket-bounds", "9,3"], "rising"),
    ],
)
def test_cli_rejects_invalid_options(option, message):
    with pytest.raises(SystemExit, match=message):
        main(["run", "ar_aging_pivot", "--source", "anywhere", *option])
