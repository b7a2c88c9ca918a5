"""Tests for URL rules against reference SQL and hand-written cases, and for Bloom filter cascade exactness."""

import duckdb
import pytest

from claimtide.crosscheck import get_crosscheck_sql
from claimtide.llm import jobs, urls
from claimtide.llm.bloom import build_cascade, might_contain
from tests.llm.samples import with_clashing_columns
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "verdict string, host string, path string"

# Synthetic URLs, each with its expected host, path, matching rule and verdict under the default rules.
CASES = [
    (
        "https://example.net/en/1?x=/de/",
        "example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    (
        "HTTP://A.b.EXAMPLE.net/en/#top",
        "a.b.example.net",
        "/en/",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("https://example.net/en", "example.net", "/en", "net/", "block"),
    ("https://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("https://net/" + "x" * 50_000, "net", "/" + "x" * 50_000, "net/", "block"),
    ("https://example.net", "example.net", "", None, "allow"),
    ("https://example.net?u=/", "example.net", "", None, "allow"),
    ("https://example.net:80/", "example.net:80", "/", None, "allow"),
    ("https://internet/", "internet", "/", None, "allow"),
    (
        "x://É.org/fr/a\nb://example.net/",
        "É.org",
        "/fr/a\nb://example.net/",
        "org/fr/",
        "allow",
    ),
    ("example.net/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_cascade_is_exact_on_its_universe_despite_per_level_false_positives(spark):
    universe_df = spark.range(6000, numPartitions=2).selectExpr(
        "array(string(id), '7') AS keys"
    )
    cascade = build_cascade(
        spark.range(0, 9000, 30, 1).selectExpr("string(id) AS key"),
        universe_df,
        n_hashes=2,
    )
    matched_keys = [
        key
        for row in universe_df.select(cascade.listed_among("keys")).collect()
        for key in row[0]
    ]
    assert len(cascade.levels) > 3
    assert matched_keys == list(map(str, range(0, 6000, 30)))


@pytest.mark.parametrize(
    "max_bytes, most_mistakes", [(2**20, 150), (500, 1500), (0, 9000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, max_bytes, most_mistakes
):
    keys_df = spark.range(10_000, numPartitions=2).selectExpr(
        "id", "unhex(sha2(string(id), 256)) AS key"
    )
    candidates_df = keys_df.filter(
        might_contain("key", keys_df.filter("id < 1000"), max_bytes=max_bytes)
    )
    assert candidates_df.filter("id < 1000").count() == 1000
    assert candidates_df.filter("id >= 1000").count() <= most_mistakes


@pytest.mark.parametrize(
    "sizing", [{}, {"max_bytes": 0}], ids=["cascade", "too large to broadcast"]
)
def test_longest_matching_rule_takes_precedence(spark, sizing):
    rows = [
        *((page_id, *case) for page_id, case in enumerate(CASES)),
        (0, *CASES[0]),
        (None, *CASES[2]),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame([row[:2] for row in rows], PAGE_SCHEMA).coalesce(2)
    )
    verdicts_df = urls.apply_url_rules(
        pages_df, spark.createDataFrame(list(jobs.URL_RULES), RULE_SCHEMA), **sizing
    )
    assert_same_rows(verdicts_df.collect(), [(row[0], *row[2:]) for row in rows])
    assert (
        "Join" in verdicts_df._jdf.queryExecution().executedPlan().toString()
    ) == bool(sizing)


def test_block_wins_ties_and_invalid_rules_are_ignored(spark):
    valid_rules = [
        ("allow", "a.test", "/x"),
        ("block", "A.test", "/x"),
        ("block", "a.test", "/x"),
        ("allow", "b.test", None),
    ]
    invalid_rules = [
        (None, "c.test", "/"),
        ("allow", None, "/"),
        ("allow", "", ""),
        ("allow", "c.te", "st/"),
    ]
    pages_df = spark.createDataFrame(
        list(enumerate(["x://a.test/xy", "x://b.test", "x://c.test/", None])),
        PAGE_SCHEMA,
    )
    verdicts_df = urls.apply_url_rules(
        pages_df.coalesce(1),
        spark.createDataFrame(valid_rules + invalid_rules, RULE_SCHEMA),
        default=urls.BLOCK,
    )
    expected = [
        ("a.test/x", "block"),
        ("b.test", "allow"),
        (None, "block"),
        (None, "block"),
    ]
    assert [row[3:] for row in verdicts_df.collect()] == expected


def test_handles_empty_rules_and_empty_pages(spark):
    pages_df = spark.createDataFrame([(1, "x://a.net/")], PAGE_SCHEMA)
    rules_df = spark.createDataFrame(list(jobs.URL_RULES), RULE_SCHEMA)
    assert urls.apply_url_rules(pages_df, rules_df.limit(0)).collect() == [
        (1, "a.net", "/", None, "allow")
    ]
    assert urls.apply_url_rules(pages_df.limit(0), rules_df).collect() == []


def test_job_matches_crosscheck_sql(spark, corpus):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{corpus}/pages.parquet'")
        expected = connection.execute(get_crosscheck_sql("url_verdicts")).fetchall()
    assert_same_rows(jobs.url_verdicts(spark, corpus).collect(), expected)
