"""Tests for reading source tables and for crash-safe storage and publishing of results."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from claimtide.receivables.jobs import days_in_ar
from claimtide.session import materialize, new_scratch_path, session_defaults
from claimtide.sources.catalog import (
    BUILT_AT,
    publish_table_view,
    publish_table,
    read_published,
)
from claimtide.sources.schemas import RAW_ADJUSTMENTS, RAW_CLAIMS
from claimtide.sources.storage import GrowingTable, PartitionedTable, SnapshotTable
from claimtide.sources.tables import conform_to_schema, read_table
from claimtide.staging.jobs import stg_claims
from claimtide.streaming.jobs import stream_ar_aging
from tests.support import assert_matches_sql, collect_as_dict, session_conf


def ids(df):
    return sorted(row.id for row in df.collect())


def simulate_uncommitted_write(df, path):
    """Write Parquet files without a _SUCCESS marker, as if the job was killed before committing."""
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)


def test_snapshot_table_reads_only_latest_committed_write(spark, target):
    table = SnapshotTable(spark, target)
    first_write_path = table.replace(spark.range(2), "first")
    simulate_uncommitted_write(spark.range(7, 9), f"{target}/write=00000002-killed")
    assert (ids(table.read()), table.labels(), table.superseded()) == (
        [0, 1],
        ["first"],
        [],
    )
    table.replace(spark.range(3, 4), "third")
    assert ids(table.read()) == [3]
    assert table.superseded() == [
        first_write_path,
        f"{table.path}/write=00000002-killed",
    ]


def test_append_only_table_reads_all_committed_writes(spark, target):
    table = GrowingTable(spark, target, spark.range(0).schema)
    assert ids(table.read()) == []
    table.append(spark.range(2))
    simulate_uncommitted_write(spark.range(7, 9), f"{target}/write=00000002-killed")
    table.append(spark.range(1, 3))
    assert ids(table.read()) == [0, 1, 1, 2]


def test_partitioned_table_overwrites_or_clears_only_specified_partitions(
    spark, target
):
    table = PartitionedTable(spark, target, "part")
    table.replace(spark.range(3).withColumn("part", col("id")), [0, 1, 2])
    original_partitions = table.partitions()
    table.replace(spark.range(10, 11).withColumn("part", lit(1)), [1, 2])
    assert collect_as_dict(table.read(), "part", "id") == {0: 0, 1: 10}
    assert ids(table.read([1, 5])) == [10]
    assert table.superseded() == [original_partitions["1"], original_partitions["2"]]


def test_rejects_path_traversal_in_label(spark, target):
    with pytest.raises(ValueError, match="label"):
        SnapshotTable(spark, target).replace(spark.range(1), "../elsewhere")


def test_rejects_glob_pattern_in_table_path(spark, target):
    with pytest.raises(ValueError, match="pattern"):
        SnapshotTable(spark, f"{target}/run[1]")


def test_read_published_raises_for_missing_table(spark, target):
    with pytest.raises(FileNotFoundError, match="Nothing is stored"):
        read_published(spark, target, "scratch", "missing")


def test_published_table_updates_only_after_successful_build(spark, target):
    publish_table(spark.range(2), target, "scratch", "numbers")
    failing_df = spark.range(5).filter(assert_true(col("id") < 4).isNull())
    with pytest.raises(PySparkException):
        publish_table(failing_df, target, "scratch", "numbers")
    assert (
        ids(spark.table("scratch.numbers"))
        == ids(read_published(spark, target, "scratch", "numbers"))
        == [0, 1]
    )
    publish_table(spark.range(5, 6), target, "scratch", "numbers")
    assert ids(spark.table("scratch.numbers")) == [5]
    publish_table(
        spark.range(1).withColumn("extra", lit("x")), target, "scratch", "numbers"
    )
    assert spark.table("scratch.numbers").columns == ["id", "extra", BUILT_AT]


def test_partitioned_table_view_reflects_latest_committed_write(spark, target):
    df = spark.range(4).withColumn("part", col("id") % 2)
    table = PartitionedTable(spark, f"{target}/parts", "part", df.schema)

    def publish_and_read():
        publish_table_view(target, "scratch", "parts", table)
        return spark.table("scratch.parts")

    assert (ids(publish_and_read()), publish_and_read().dtypes) == ([], df.dtypes)
    table.replace(df, [0, 1])
    table.replace(df.filter("id = 3"), [1])
    simulate_uncommitted_write(
        spark.range(7, 9), f"{table.path}/write=00000003-killed/part=0"
    )
    assert collect_as_dict(publish_and_read(), "id", "part") == {0: 0, 2: 0, 3: 1}
    # Corrupt partition 1 to verify partition pruning: a filter on partition 0 must not open these files.
    for file in Path(target).glob("parts/write=00000002-*/part=1/*.parquet"):
        file.write_bytes(b"garbled")
    assert ids(spark.table("scratch.parts").filter("part = 0")) == [0, 2]
    table.replace(df.limit(0), [0, 1])
    assert ids(publish_and_read()) == []


def test_publish_does_not_overwrite_externally_created_table(spark, target):
    spark.range(3).write.saveAsTable("default.hand_made")
    with pytest.raises(ValueError, match="left as it is"):
        publish_table(spark.range(1), target, "default", "hand_made")
    assert ids(spark.table("default.hand_made")) == [0, 1, 2]


def test_conform_to_schema_casts_strictly_and_rejects_missing_columns(spark):
    def make_string_df(amount):
        row = "A-1", "C-1", "void", "2025-01-31", amount, "2025-01-31 08:00:00"
        return spark.createDataFrame([row], list(RAW_ADJUSTMENTS.columns))

    row = conform_to_schema(make_string_df("1.005"), RAW_ADJUSTMENTS).first()
    assert (row.adjustment_id, str(row.adjustment_amount), row.posted_date.day) == (
        "A-1",
        "1.01",
        31,
    )
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        conform_to_schema(make_string_df("n/a"), RAW_ADJUSTMENTS).collect()
    with pytest.raises(ValueError, match="lacks the columns posted_date"):
        conform_to_schema(make_string_df("1").drop("posted_date"), RAW_ADJUSTMENTS)


def test_jobs_read_partitioned_source(spark, messy, tmp_path):
    claims_df = read_table(spark, messy, RAW_CLAIMS)
    claims_df.write.partitionBy("payer_id").parquet(
        str(tmp_path / "raw_claims.parquet")
    )
    for job in (stg_claims, days_in_ar, stream_ar_aging):
        assert_matches_sql(job(spark, str(tmp_path)), messy, job.__name__)


def test_materialize_checkpoints_to_shared_directory(spark):
    materialize(spark.range(3))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    assert any(checkpoint_dir.glob("rdd-*/part-*"))
    assert checkpoint_dir.is_relative_to(
        Path(new_scratch_path(spark).removeprefix("file:")).parent
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))


def test_session_defaults_preserve_existing_config_and_revert_on_exit(spark):
    with session_conf(spark, {"spark.test.chosen": "mine"}):
        with session_defaults(
            spark, {"spark.test.chosen": "default", "spark.test.open": "default"}
        ):
            assert (
                spark.conf.get("spark.test.chosen"),
                spark.conf.get("spark.test.open"),
            ) == ("mine", "default")
        assert (
            spark.conf.get("spark.test.chosen"),
            spark.conf.get("spark.test.open", None),
        ) == ("mine", None)
