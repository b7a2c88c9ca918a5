"""URL filtering with allow and block rules on host and path, using a Bloom filter cascade.

Each rule is encoded as a key, and each URL has only a few candidate keys: a host suffix plus a path
prefix. The cascade is built to be exact over the candidate keys of all URLs, so URLs are evaluated
map-side without a join or shuffle.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from claimtide.functions import ColumnOrName
from claimtide.llm.bloom import CascadeTooLarge, build_cascade
from claimtide.operators.joins import attach

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_RULE_LINE = rf"\A(?:({ALLOW}|{BLOCK})\s+)?([^/\s]*[^/\s:])(/\S*)?\z"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """The rules in text files with lines such as ``allow example.net/en/`` or ``block net/``.

    A line without a verdict blocks, as in published lists of domains, and one without a path covers the
    whole host. Blank lines and comments from ``#`` are skipped. Any other line is an error.
    """
    line = regexp_replace("value", r"\A\s+|\s*(#.*)?\z", "")
    lines = spark.read.text(path).select(line.alias("line")).filter(col("line") != "")
    parse_error = raise_error(concat(lit("Not a URL rule: "), "line"))
    validated_line = when(col("line").rlike(_RULE_LINE), col("line")).otherwise(
        parse_error
    )
    verdict, host, prefix = (
        regexp_extract(validated_line, _RULE_LINE, group) for group in (1, 2, 3)
    )
    return lines.select(
        when(verdict == ALLOW, ALLOW).otherwise(BLOCK), host, prefix
    ).toDF("verdict", "host", "path")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    key: str = "page_id",
    url: str = "url",
    default: str = ALLOW,
    **sizing: int,
) -> DataFrame:
    """Return each row's ``key``, ``host`` and ``path``, with the best matching ``rule`` and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path; a null path matches all. The longest rule takes precedence, and block wins
    ties. If no rule matches, as for a null URL or one without ``://``, the rule is null and the verdict is
    ``default``. Rules that lack a host or verdict, or can never match, are ignored. The output has one row
    per input row, including duplicates, and is empty for empty input. Other columns are ignored.

    ``pages`` is read twice and must not change between reads. ``sizing`` is passed to :func:`build_cascade`;
    if the cascade would exceed its size limit, the lookup falls back to a join with the same result.
    """
    rules = _get_valid_rules(rules)
    rule_keys = rules.select(
        _key(col("verdict"), col("host"), col("path")).alias("key")
    )
    parsed = pages.select(
        col(key).alias("id"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    keyed = parsed.withColumn("keys", _candidate_keys(rules))
    try:
        matched = keyed.withColumn(
            "fitting", build_cascade(rule_keys, keyed, **sizing).listed_among("keys")
        )
    except CascadeTooLarge:
        matched = _match_by_join(keyed, rule_keys)
    longest_match = array_max(
        transform("fitting", lambda match: struct(length(match), match.alias("key")))
    )
    return matched.withColumn("winner", split(longest_match["key"], " ", 2)).select(
        col("id").alias(key),
        "host",
        "path",
        col("winner")[1].alias("rule"),
        coalesce(col("winner")[0], lit(default)).alias("verdict"),
    )


def _get_valid_rules(rules: DataFrame) -> DataFrame:
    cleaned = rules.select(
        "verdict",
        _lower_ascii("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    can_match = col("host").rlike(r"\A[^/]+\z") & col("path").rlike(r"\A(/|\z)")
    return cleaned.filter(col("verdict").isin(ALLOW, BLOCK) & can_match)


def _candidate_keys(rules: DataFrame) -> Column:
    """Build the candidate keys for ``host`` and ``path``, one per distinct rule shape.

    A shape is a (verdict, host label count, path length) tuple, so even a large rule set has few.
    """
    n_labels = size(split("host", r"\."))
    shapes = (
        rules.select(
            "verdict", n_labels.alias("labels"), length("path").alias("length")
        )
        .distinct()
        .collect()
    )
    schema = "array<struct<verdict: string, labels: int, length: int>>"
    shapes_col = from_json(
        lit(json.dumps([shape.asDict() for shape in shapes])), schema
    )

    def build_key(shape: Column) -> Column:
        host_suffix = call_function(
            "substring_index", col("host"), lit("."), -shape["labels"]
        )
        return _key(shape["verdict"], host_suffix, left("path", shape["length"]))

    return transform(
        F.filter(shapes_col, lambda shape: shape["length"] <= length("path")), build_key
    )


def _match_by_join(keyed: DataFrame, rule_keys: DataFrame) -> DataFrame:
    candidates = keyed.select("keys").distinct().withColumn("key", explode("keys"))
    matches = attach(candidates, rule_keys.distinct(), ["key"], "left_semi")
    return attach(
        keyed,
        matches.groupBy("keys").agg(collect_set("key").alias("fitting")),
        ["keys"],
    )


def _key(verdict: Column, host: Column, path: Column) -> Column:
    return concat(verdict, lit(" "), host, path)


def _lower_ascii(text: ColumnOrName) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
