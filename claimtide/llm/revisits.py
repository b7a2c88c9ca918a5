"""Reconstruct full responses from a crawler's "not modified" revisit records.

A revisit record only states that a page is unchanged since the previous capture. An as-of join matches
it to the latest earlier full response for its canonical URL. If their validators match, the revisit
reuses that response's payload, with the stored headers updated as in an HTTP cache (RFC 9111,
section 4.3.4).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)

from claimtide.functions import ColumnOrName
from claimtide.llm.groups import GroupSplit
from claimtide.llm.warc import header
from claimtide.operators.scans import last_non_null, scan_groups
from claimtide.session import materialize_as_parquet

RESOLVED = "resolved"

# Headers that a 304 response may update. Headers that describe the payload are excluded.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

# Skew threshold: a payload referenced by more revisits than this is replicated across several tasks.
_REVISITS_PER_PAYLOAD = 2**10

_NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
_URL = r"\A\s*([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#\s]+)([^?#]*)\??([^#]*)"
_TRACKING_PARAMETER = r"(?i)\A(utm_\w+|fbclid|gclid)="


def canonicalize_url(url: ColumnOrName) -> Column:
    """Return the canonical form of the URL, or null if it lacks a scheme or host.

    Lowercases the scheme and host, and removes the user info, default port, fragment and tracking
    parameters. The remaining query parameters are sorted, and an empty path becomes ``/``.
    """
    scheme, host, path, query = (
        regexp_extract(trim(url), _URL, group) for group in range(1, 5)
    )
    origin = regexp_replace(
        lower(concat(scheme, host)), r"\A(http:.*):80\z|\A(https:.*):443\z", "$1$2"
    )
    query_params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    base_url = concat(origin, when(path == "", "/").otherwise(path))
    canonical_url = concat_ws(
        "?", base_url, nullif(array_join(sort_array(query_params), "&"), lit(""))
    )
    return when(scheme != "", canonical_url)


def resolve_revisits(
    records: DataFrame, permitted_headers: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row per revisit in the parsed ``records``, with its ``outcome`` and matched response.

    A full response has status 200 and is not truncated. It must be strictly earlier than the revisit, and
    timestamp ties go to the greatest record id. There is no fallback to an older response if validation
    fails. The outcomes are:

    * ``resolved``: ``http_headers`` and ``payload`` hold the reconstructed response. Otherwise they are null.
    * ``other_profile``: the revisit does not have the "not modified" profile.
    * ``unplaced``: the revisit lacks a valid URL or timestamp.
    * ``no_earlier_response``: no full response precedes it. ``response_id`` is null, as in the two cases above.
    * ``validator_mismatch``: the payload digest, ETag or (if either ETag is missing) Last-Modified differs.
    * ``no_validator``: none of these validators is present in both records.

    Duplicate revisits each get a row, responses are deduplicated, and empty input gives no rows. Other
    columns are ignored. Only headers pass through the as-of join, which splits skewed URLs into time
    ranges; payloads are read again and shuffled once.
    """
    classified = materialize_as_parquet(
        _classify_revisits(
            _attach_previous_response(materialize_as_parquet(_build_timeline(records))),
            permitted_headers,
        )
    )
    resolved, unresolved = (
        classified.filter(predicate("source")) for predicate in (isnotnull, isnull)
    )
    split = GroupSplit(resolved, "source", _REVISITS_PER_PAYLOAD)
    # Cast to the exact type of the materialized join key so that the join reuses the payload shuffle.
    join_key = (
        _response_key().cast(classified.schema["source"].dataType).alias("source")
    )
    payloads = split.repeat(
        records.filter(_is_full_response()).select(join_key, "payload")
    )
    payloads = payloads.groupBy("source", "part").agg(
        any_value("payload").alias("payload")
    )
    reconstructed = split.deal(resolved, col("serial")).join(
        payloads, ["source", "part"], "left"
    )
    return reconstructed.unionByName(unresolved, allowMissingColumns=True).drop(
        "source", "part", "parts", "serial"
    )


def _is_full_response() -> Column:
    return (
        (col("record_type") == "response")
        & (col("http_status") == 200)
        & ~col("truncated").eqNullSafe(True)
    )


def _response_key() -> Column:
    """Build a key that identifies a response even when record ids are missing or duplicated."""
    return struct(
        "record_id",
        xxhash64("target_uri", "captured_at", "payload").alias("content_hash"),
    )


def _build_timeline(records: DataFrame) -> DataFrame:
    is_response = col("record_type") == "response"
    is_not_modified = coalesce(
        col("profile").contains(_NOT_MODIFIED_PROFILE), col("http_status") == 304
    )
    return records.filter(
        (col("record_type") == "revisit") | _is_full_response()
    ).select(
        "record_id",
        canonicalize_url("target_uri").alias("url"),
        "captured_at",
        "payload_digest",
        coalesce("http_headers", array()).alias("headers"),
        is_response.alias("is_response"),
        is_not_modified.eqNullSafe(True).alias("not_modified"),
        when(is_response, _response_key()).alias("source"),
        monotonically_increasing_id().alias("serial"),
    )


def _attach_previous_response(timeline: DataFrame) -> DataFrame:
    """Return the revisits, each with its latest earlier response in the ``stored`` column."""
    has_join_keys = isnotnull("url") & isnotnull("captured_at")
    response = when(
        col("is_response") & has_join_keys,
        struct("source", "captured_at", "payload_digest", "headers"),
    )
    order_by = [
        "captured_at",
        "is_response",
        "source",
        "payload_digest",
        "headers",
        "serial",
    ]
    joined = scan_groups(
        timeline, ["url"], order_by, stored=last_non_null(response)
    ).filter(~col("is_response"))
    return joined.withColumns(
        {"is_placed": has_join_keys, "stored": when(col("not_modified"), col("stored"))}
    )


def _classify_revisits(
    revisits: DataFrame, permitted_headers: Sequence[str]
) -> DataFrame:
    outcome = (
        when(~col("not_modified"), "other_profile")
        .when(~col("is_placed"), "unplaced")
        .when(isnull("stored"), "no_earlier_response")
        .when(isnull("agrees"), "no_validator")
        .when(col("agrees"), RESOLVED)
        .otherwise("validator_mismatch")
    )
    is_resolved = col("outcome") == RESOLVED
    return (
        revisits.withColumn("agrees", _validators_match())
        .withColumn("outcome", outcome)
        .select(
            "record_id",
            "url",
            "captured_at",
            "outcome",
            col("stored.source.record_id").alias("response_id"),
            col("stored.captured_at").alias("response_captured_at"),
            when(is_resolved, _merge_headers(permitted_headers)).alias("http_headers"),
            when(is_resolved, col("stored.source")).alias("source"),
            "serial",
        )
    )


def _validators_match() -> Column:
    """Return whether the validators match, or null if no validator is present in both records.

    A weak ETag on the revisit matches a weak or strong stored ETag; a strong ETag matches only itself.
    """
    etag = header("headers", "etag")
    stored_etag = header("stored.headers", "etag")
    same_last_modified = header("headers", "last-modified") == header(
        "stored.headers", "last-modified"
    )
    same_version = coalesce(
        etag.isin(stored_etag, concat(lit("W/"), stored_etag)), same_last_modified
    )
    return least(same_version, col("payload_digest") == col("stored.payload_digest"))


def _merge_headers(permitted_headers: Sequence[str]) -> Column:
    """Upsert the revisit's permitted headers into the stored headers, replacing all values with the same name."""
    updates = F.filter(
        "headers",
        lambda field: lower(field["name"]).isin(
            [name.lower() for name in permitted_headers]
        ),
    )

    def is_updated(field: Column) -> Column:
        return exists(
            updates, lambda update: lower(update["name"]) == lower(field["name"])
        )

    return concat(F.filter("stored.headers", lambda field: ~is_updated(field)), updates)
