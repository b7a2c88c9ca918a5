"""Patient identity resolution: find patient ids that belong to the same person.

Match keys are generated for each record, and the record is linked to the lowest id that shares
each key. This yields the same connected components as pairwise comparison, with at most one edge
per record and key regardless of how many records share the key.
"""

import unicodedata
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    nullif,
    overlay,
    regexp_replace,
    replace,
    sequence,
    soundex,
    stack,
    struct,
    substring_index,
    translate,
    upper,
    when,
    xxhash64,
)

from claimtide.operators.graphs import connected_components
from claimtide.operators.joins import attach
from claimtide.session import shuffle_partitions, materialize_as_parquet

# Placeholders that registration staff enter when the real value is unknown.
UNKNOWN_BIRTH_DATE = date(1900, 1, 1)
UNKNOWN_MEMBER_NUMBER = "UNKNOWN"

# Weight of each field in the match score.
_NAME_WEIGHT = 0.5
_BIRTH_WEIGHT = 0.3
_MEMBER_WEIGHT = 0.2

# Maps accented uppercase Latin letters to their ASCII base letters.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(ord("À"), ord("ỿ")))
    if "A" <= (base := unicodedata.normalize("NFD", letter)[0]) <= "Z"
}


def build_identity_clusters(patients: DataFrame) -> DataFrame:
    """Return each patient's master id (the lowest id in its cluster) and cluster size.

    Two records are linked if they share a birth date and either a name or a member number.
    Clusters are the connected components of the resulting graph.
    """
    normalized = materialize_as_parquet(_normalize_identifiers(patients))
    match_keys = stack(lit(2), lit("name"), col("name"), lit("member"), col("member"))
    edges = _build_edges(
        normalized.select(
            "patient_id", "born", match_keys.alias("field", "text")
        ).dropna()
    )
    master_ids = connected_components(edges.toDF("node", "other")).toDF(
        "patient_id", "master_patient_id"
    )
    cluster_sizes = master_ids.groupBy("master_patient_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    cluster_members = normalized.join(master_ids, "patient_id", "left").select(
        "patient_id",
        coalesce("master_patient_id", "patient_id").alias("master_patient_id"),
    )
    return attach(cluster_members, cluster_sizes, ["master_patient_id"]).fillna(
        {"cluster_size": 1}
    )


def find_probable_matches(patients: DataFrame) -> DataFrame:
    """Return pairs of probable duplicate records, with a ``match_score`` between 0 and 1.

    Records match if they share a birth date or a member number and their names are within one typo;
    if they share a birth date and one part of the name, and the other part has the same Soundex code;
    or if they share both birth date and member number. Names are compared by their letters only,
    ignoring case and accents. Two names are within one typo if deleting at most one letter from each
    makes them equal (symmetric delete), which covers a deletion, insertion, substitution or transposition.
    """
    normalized = materialize_as_parquet(
        _normalize_identifiers(patients).withColumn("name", _normalize_name("name"))
    )
    edges = _build_edges(_build_blocking_keys(normalized)).distinct()
    candidates = normalized.toDF(*(f"matched_{name}" for name in normalized.columns))
    pairs = attach(
        edges.join(normalized, "patient_id"), candidates, ["matched_patient_id"]
    )
    max_name_length = greatest(length("name"), length("matched_name"))
    features = pairs.select(
        "patient_id",
        "matched_patient_id",
        "patient_name",
        "matched_patient_name",
        (1 - levenshtein("name", "matched_name") / max_name_length).alias(
            "name_similarity"
        ),
        (col("born") == col("matched_born")).alias("same_birth_date"),
        (col("member") == col("matched_member")).alias("same_member_number"),
    )
    weights = {
        "name_similarity": _NAME_WEIGHT,
        "same_birth_date": _BIRTH_WEIGHT,
        "same_member_number": _MEMBER_WEIGHT,
    }
    # A field that is null in either record gets a neutral score of 0.5.
    score = sum(
        coalesce(col(name).cast("double"), lit(0.5)) * weight
        for name, weight in weights.items()
    )
    return features.withColumn("match_score", F.round(score, 4))


def _normalize_identifiers(patients: DataFrame) -> DataFrame:
    """Return each patient's normalized ``name``, ``born`` and ``member``, with unknown values set to null."""
    return patients.select(
        "patient_id",
        "patient_name",
        _normalize_text("patient_name").alias("name"),
        nullif("date_of_birth", lit(UNKNOWN_BIRTH_DATE)).alias("born"),
        nullif(_normalize_text("member_number"), lit(UNKNOWN_MEMBER_NUMBER)).alias(
            "member"
        ),
    )


def _normalize_text(column: str) -> Column:
    return nullif(upper(replace(column, lit(" "))), lit(""))


def _normalize_name(column: str) -> Column:
    """Strip accents from a name and keep only letters and commas; return null if it has no letters."""
    unaccented = translate(
        column, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return when(
        col(column).rlike(r"\p{L}"), regexp_replace(unaccented, r"[^\p{L},]", "")
    )


def _build_blocking_keys(patients: DataFrame) -> DataFrame:
    birth_date = col("born")
    member_number = col("member")
    name = col("name")
    family_name = substring_index(name, ",", 1)
    given_name = substring_index(name, ",", -1)
    record_keys = array(
        _key("card", birth_date, member_number),
        _key("family", birth_date, concat(family_name, soundex(given_name))),
        _key("given", birth_date, concat(given_name, soundex(family_name))),
    )
    # The position just past the end deletes nothing, so it yields the unmodified name.
    delete_position = explode(sequence(lit(1), length(name) + 1)).alias("position")
    name_variant = overlay(name, lit(""), "position", 1)
    variant_keys = array(
        _key("born", birth_date, name_variant),
        _key("member", member_number, name_variant),
    )
    # Repartition first, because each record explodes into dozens of keys.
    repartitioned = patients.repartition(
        shuffle_partitions(patients.sparkSession), "patient_id"
    )
    return (
        patients.select("patient_id", inline(record_keys))
        .union(
            repartitioned.select("*", delete_position).select(
                "patient_id", inline(variant_keys)
            )
        )
        .dropna()
    )


def _key(rule: str, fixed: Column, variant: Column) -> Column:
    """Hash the two parts of a match key into a struct, or return null if either part is null."""
    hashes = struct(
        xxhash64(lit(rule), fixed).alias("fixed"), xxhash64(variant).alias("variant")
    )
    return when(fixed.isNotNull() & variant.isNotNull(), hashes)


def _build_edges(match_keys: DataFrame) -> DataFrame:
    """Pair each ``patient_id`` with the lowest one that has the same values in the other columns."""
    key_cols = match_keys.drop("patient_id").columns
    shared_keys = (
        match_keys.groupBy(*key_cols)
        .agg(
            F.min("patient_id").alias("matched_patient_id"),
            F.max("patient_id").alias("highest"),
        )
        .filter(col("matched_patient_id") < col("highest"))
    )
    edges = attach(match_keys, shared_keys, key_cols, "inner").filter(
        col("patient_id") != col("matched_patient_id")
    )
    return edges.select("patient_id", "matched_patient_id")
