"""Licence detection by matching digests of canonicalized text.

Canonicalization follows the SPDX matching guidelines: it ignores case, punctuation, whitespace, list markers,
copyright lines and holder names within clauses, and normalizes equivalent spellings.
Any other change, such as an added clause, produces a different digest and does not match. Only digests are
joined, so the text itself is never shuffled.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_union,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    create_map,
    get,
    isnotnull,
    lit,
    lower,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    when,
)

from claimtide.llm.batches import sanitize_text
from claimtide.operators.joins import attach
from claimtide.session import materialize_as_parquet

# Maps words that are equivalent in licence text to their canonical spelling.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

_NOT_WORD = r"[^\p{L}\p{N}]"
# Matches a copyright notice, but not a wrapped sentence whose line happens to start with "copyright".
_COPYRIGHT_LINE = (
    rf"\A{_NOT_WORD}*?(copyright\s*(\(c\)|©|\d{{4}}|[<\[{{])|©|\(c\)\s*\d{{4}})"
)
# Opening phrases of licence terms. On a copyright line, the notice ends before a sentence starting with one.
_LICENCE_OPENINGS = "permission is hereby|permission to use|redistribution and use|licen[cs]ed under|released under"
_TEXT_AFTER_COPYRIGHT = rf"[.;>]\s+((?:{_LICENCE_OPENINGS}).*)"
_LIST_MARKER = r"\A[\s#*/;-]*\(?(\d{1,2}|[a-z])[.)]\s"
_ALL_RIGHTS_RESERVED = "allrightsreserved"

# Maps short-licence clauses that contain a holder name (up to 100 characters) to their form without the name.
_NAMED_CLAUSES = {
    "neitherthenames?of.{1,100}?northenamesof.{0,100}?contributorsmaybeusedto": "nonamemaybeusedto",
    "thenames?of.{1,100}?maynotbeusedto": "nonamemaybeusedto",
    "softwareisprovidedby.{1,100}?asisandany": "softwareisprovidedasisandany",
    "providedasisand.{1,100}?disclaims?allwarranties": "providedasisanddisclaimsallwarranties",
    "innoeventshall.{1,100}?beliableforany": "innoeventshallbeliableforany",
}
# Matches BSD clause numbers, which are no longer at the start of a line in reflowed text.
_CLAUSE_NUMBER = "[1-3](?=redistributions|nonamemaybeusedto)"

# Maximum number of known digests to broadcast, at about 100 bytes each.
_MAX_BROADCAST_DIGESTS = 100_000


def compute_licence_digests(licences_df: DataFrame) -> DataFrame:
    """Return the ``licence`` and canonical ``digest`` for each (``licence``, ``text``) row."""
    lines_df = _canonicalize_lines(
        licences_df.select(col("licence").alias("key"), "text")
    )
    return lines_df.select(
        col("key").alias("licence"), _digest(_concat_lines("lines")).alias("digest")
    )


def detect_licences(
    documents_df: DataFrame,
    known_digests_df: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's key, canonical ``digest``, ``licence`` and ``notices``.

    ``known_digests_df`` has ``licence`` and ``digest`` columns. Rows with a null in either are ignored. If two
    licences share a digest, the name that sorts first is used.

    ``licence`` is the licence that matches the full text, or null. ``notices`` is the sorted list of licences
    that match a complete paragraph or line, which detects notices embedded in longer text. Null, empty or
    copyright-only text has a null digest and matches nothing. Rows are deduplicated by key (including null
    keys) and digest, and empty input returns no rows. Other columns are ignored.
    """
    known_digests_df = materialize_as_parquet(
        known_digests_df.groupBy("digest")
        .agg(F.min("licence").alias("licence"))
        .dropna()
    )
    if known_digests_df.count() <= _MAX_BROADCAST_DIGESTS:
        known_digests_df = broadcast(known_digests_df)
    paragraphs = split(concat_ws("\n", "lines"), "\n\n")
    passages = array_union(
        "lines",
        transform(paragraphs, lambda paragraph: _concat_lines(split(paragraph, "\n"))),
    )
    digests = transform(concat(array(_concat_lines("lines")), passages), _digest)
    exploded_df = (
        _canonicalize_lines(
            documents_df.select(col(key_col).alias("key"), col(text_col).alias("text"))
        )
        .select("key", digests.alias("digests"))
        .withColumn("entire", col("digests")[0])
        .select("key", "entire", posexplode_outer("digests").alias("place", "digest"))
    )
    is_full_text = col("place") == 0
    joined_df = attach(exploded_df, known_digests_df, ["digest"]).filter(
        is_full_text | isnotnull("licence")
    )
    return (
        joined_df.groupBy("key", "entire")
        .agg(
            get(collect_set(when(is_full_text, col("licence"))), 0).alias("licence"),
            sort_array(collect_set(when(~is_full_text, col("licence")))).alias(
                "notices"
            ),
        )
        .select(
            col("key").alias(key_col),
            col("entire").alias("digest"),
            "licence",
            "notices",
        )
    )


def _canonicalize_lines(texts_df: DataFrame) -> DataFrame:
    """Return each ``key`` with its text split into lowercase alphanumeric ``lines``, with copyright notices removed."""
    spelling_map = create_map(*map(lit, chain.from_iterable(EQUIVALENT_WORDS.items())))

    def canonicalize_line(line: Column) -> Column:
        terms = when(
            line.rlike(_COPYRIGHT_LINE), regexp_extract(line, _TEXT_AFTER_COPYRIGHT, 1)
        ).otherwise(line)
        words = split(regexp_replace(terms, _LIST_MARKER, ""), f"{_NOT_WORD}+")
        normalized_words = transform(
            words,
            lambda word: when(
                word.isin(*EQUIVALENT_WORDS), spelling_map[word]
            ).otherwise(word),
        )
        return concat_ws("", normalized_words)

    lowercase_text = replace(lower(sanitize_text("text")), lit(" & "), lit(" and "))
    return texts_df.select(
        "key",
        transform(split(lowercase_text, r"\n|\r\n?"), canonicalize_line).alias("lines"),
    )


def _concat_lines(lines: Column | str) -> Column:
    """Concatenate lines, dropping "All rights reserved" as part of the copyright notice unless it is the only text."""
    return when(
        concat_ws("", lines) == _ALL_RIGHTS_RESERVED, _ALL_RIGHTS_RESERVED
    ).otherwise(concat_ws("", array_remove(lines, _ALL_RIGHTS_RESERVED)))


def _digest(canonical: Column) -> Column:
    without_names = canonical
    for pattern, replacement in _NAMED_CLAUSES.items():
        without_names = regexp_replace(without_names, pattern, replacement)
    return when(
        canonical != "", sha2(regexp_replace(without_names, _CLAUSE_NUMBER, ""), 256)
    )
