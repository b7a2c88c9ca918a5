"""Test helpers for building small source directories and comparing job output with cross-check SQL."""

import math
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimtide.crosscheck import get_crosscheck_sql, expand_placeholders
from claimtide.sources.schemas import SOURCE_TABLES, Kind

ARROW_TYPES = {
    Kind.ID: pa.int64(),
    Kind.CODE: pa.string(),
    Kind.TEXT: pa.string(),
    Kind.DATE: pa.date32(),
    Kind.TIME: pa.timestamp("us"),
    Kind.MONEY: pa.decimal128(12, 2),
    Kind.COUNT: pa.int32(),
    Kind.SEQUENCE: pa.int64(),
    Kind.FLAG: pa.bool_(),
    Kind.PRICES: pa.list_(
        pa.struct({"procedure_code": pa.string(), "unit_price": pa.decimal128(12, 2)})
    ),
}
PARSERS = {
    Kind.DATE: date.fromisoformat,
    Kind.TIME: datetime.fromisoformat,
    Kind.MONEY: Decimal,
}


class Source:
    """A source directory in which every table starts empty and each delivery appends one Parquet file."""

    def __init__(self, source_dir: Path):
        self.path = str(source_dir)
        self._rows_delivered = 0
        for table in SOURCE_TABLES:
            (source_dir / f"{table.name}.parquet").mkdir(parents=True)
            self.deliver(table)

    def deliver(self, table, *rows, **defaults):
        """Write ``rows`` to a new Parquet file and return its path.

        Each row is a dict that overrides ``defaults``. Dates and monetary amounts can be given as strings.
        """
        typed_rows = []
        for row in rows:
            assert {*row, *defaults} <= set(table.columns)
            self._rows_delivered += 1
            values = {
                "load_seq": self._rows_delivered,
                "load_date": "2025-12-31",
                **defaults,
                **row,
            }
            typed_rows.append(
                {
                    name: _coerce_value(values.get(name), kind)
                    for name, kind in table.columns.items()
                }
            )
        schema = pa.schema(
            [(name, ARROW_TYPES[kind]) for name, kind in table.columns.items()]
        )
        table_dir = Path(self.path) / f"{table.name}.parquet"
        file_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(typed_rows, schema), file_path)
        return file_path


def _coerce_value(value, kind):
    return PARSERS[kind](str(value)) if kind in PARSERS and value is not None else value


@contextmanager
def session_conf(spark, conf):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_on_call(monkeypatch, owner, method, number, after=False):
    """Inject a failure just before or after the ``number``-th call to a method and assert that the block raises it."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != number:
            return original_method(*args, **kwargs)
        if after:
            original_method(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, inject_failure)
        yield


def run_sql(source_dir, query):
    """Run a DuckDB query against the tables in ``source_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES:
            path = Path(source_dir) / f"{table.name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(expand_placeholders(query))
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df, source_dir, query_name):
    """Assert that the DataFrame has the same columns and rows as the named cross-check query."""
    columns, expected = run_sql(source_dir, get_crosscheck_sql(query_name))
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def assert_documented(spark, relation):
    """Assert that the relation and each of its columns have a comment in the catalog."""
    assert spark.catalog.getTable(relation).description
    assert [
        field.name
        for field in spark.table(relation).schema
        if not field.metadata.get("comment")
    ] == []


def assert_same_rows(actual, expected):
    """Assert that rows match in any order: doubles to nine significant digits, all other values exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"\n     got {got}\nexpected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row):
    return [
        (value is None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def collect_as_dict(df, key_column, *columns):
    """Collect a dict mapping the unique ``key_column`` to one column's value, or to a tuple for multiple columns."""
    rows = df.select(key_column, *columns).collect()
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key_column} repeats"
    return values_by_key
