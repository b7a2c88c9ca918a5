"""Tests for therapy, renewals and patient identity resolution. All patient data is synthetic."""

import random
from datetime import date
from itertools import combinations

import pytest

from claimtide.clinical import jobs, reach
from claimtide.sources.schemas import RAW_PATIENTS, RAW_THERAPIES
from tests.support import assert_same_rows, collect_as_dict, run_sql


def patients(*records):
    fields = "patient_id", "patient_name", "date_of_birth", "member_number"
    return [dict(zip(fields, record)) for record in records]


def test_census_counts_patient_once_across_overlapping_therapies_and_service_lines(
    spark, source, target
):
    source.deliver(
        RAW_THERAPIES,
        dict(therapy_id=1, service_line="pain", start_date="2025-12-30"),
        dict(
            therapy_id=2,
            service_line="PAIN",
            start_date="2025-12-31",
            end_date="2026-02-01",
        ),
        dict(therapy_id=3, service_line=None, start_date="2025-12-31"),
        dict(
            therapy_id=4,
            service_line="PAIN",
            start_date="2025-12-27",
            end_date="2025-12-27",
        ),
        dict(
            therapy_id=5,
            service_line="PAIN",
            start_date="2025-12-29",
            end_date="2025-12-28",
        ),
        patient_id=1,
    )
    assert_same_rows(
        jobs.mart_patient_census(spark, source.path, target).collect(),
        [
            (date(2025, 12, 27), "PAIN", 1, 1, 1, 1),
            (date(2025, 12, 30), "PAIN", 1, 1, 1, 1),
            (date(2025, 12, 31), "PAIN", 1, 2, 1, 1),
            (date(2025, 12, 31), None, 1, 1, 1, 1),
        ],
    )


def test_identity_clusters_are_transitive_and_ignore_placeholder_values(spark, source):
    records = patients(
        (10, "Ash, Al", "1970-01-01", "M1"),
        (9, "ASH,AL", "1970-01-01", "M2"),
        (11, "Elm, Al", "1970-01-01", "m 2"),
        (12, "Ash, Al", "1971-01-01", "M1"),
        (13, "Oak, Jo", "1900-01-01", "M3"),
        (14, "Oak, Jo", "1900-01-01", "M3"),
        (15, "Fir, Ed", "1980-01-01", "UNKNOWN"),
        (16, "Yew, Di", "1980-01-01", "unknown"),
    )
    source.deliver(RAW_PATIENTS, *records)
    clusters_df = jobs.patient_identity_clusters(spark, source.path)
    clusters = collect_as_dict(
        clusters_df, "patient_id", "master_patient_id", "cluster_size"
    )
    assert clusters == {
        **dict.fromkeys(["9", "10", "11"], ("9", 3)),
        **{str(n): (str(n), 1) for n in range(12, 17)},
    }


def test_fuzzy_matching_tolerates_typos_and_scores_by_similarity(spark, source):
    records = patients(
        (1, "Lindqvist, Maren", "1970-01-01", "M1"),
        (2, "LINDQVIST,  Marén", "1970-01-01", "M1"),
        (3, "Lnidqvist, Maren", "1970-01-01", "M2"),
        (4, "Lindqvist, Mareenn", "1970-01-01", None),
        (5, "Lindqvis, Maren", "1900-01-01", "M1"),
        (6, "Okafor, Maren", "1970-01-01", "M1"),
        (7, "Lindqvist, Tobias", "1970-01-01", "M7"),
        (8, "Lindqvist, Maren", "1995-05-05", "M8"),
        (9, None, "1970-01-01", "UNKNOWN"),
        (10, " , ", "1970-01-01", "UNKNOWN"),
        (11, ",", "1970-01-01", ""),
    )
    source.deliver(RAW_PATIENTS, *records)
    matches = collect_as_dict(
        jobs.patient_fuzzy_matching(spark, source.path),
        "patient_id",
        "matched_patient_id",
        "match_score",
    )
    assert {
        patient_id: matched_id for patient_id, (matched_id, _) in matches.items()
    } == dict.fromkeys("23456", "1")
    assert 1 == matches["2"][1] > matches["4"][1] > matches["3"][1] > 0.5


def test_fuzzy_matching_connects_all_pairs_one_typo_apart(spark, source):
    rng = random.Random(5)
    names = {
        n: "".join(rng.choices("BDKLMR", k=rng.choice([3, 4]))) + ",X"
        for n in range(150)
    }
    dobs = {n: f"1970-01-{1 + n % 10:02}" for n in names}
    source.deliver(
        RAW_PATIENTS, *patients(*((n, names[n], dobs[n], None) for n in names))
    )
    components = {n: {n} for n in names}
    for row in jobs.patient_fuzzy_matching(spark, source.path).collect():
        patient_id = int(row.patient_id)
        matched_id = int(row.matched_patient_id)
        assert matched_id < patient_id and dobs[patient_id] == dobs[matched_id]
        merged = components[patient_id] | components[matched_id]
        components.update(dict.fromkeys(merged, merged))
    variants = {
        n: {name[:i] + name[i + 1 :] for i in range(len(name) + 1)}
        for n, name in names.items()
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(names, 2)
        if dobs[a] == dobs[b] and variants[a] & variants[b]
    ]
    assert similar_pairs and all(b in components[a] for a, b in similar_pairs)


def test_fuzzy_matching_returns_one_match_per_duplicate(spark, source):
    source.deliver(
        RAW_PATIENTS,
        *patients(*((n, "Test, Patient", "1970-01-01", "M1") for n in range(300))),
    )
    assert jobs.patient_fuzzy_matching(spark, source.path).count() == 299


def test_approx_patient_counts_are_within_tolerance_for_all_levels_and_custom_period(
    spark, sample_data, target
):
    source_dir = str(sample_data / "sf0.1")
    query = """
        SELECT
            ['PAYER_MONTH', 'PAYER', 'MONTH', 'TOTAL'][grouping(payer, served) + 1], payer, served,
            count(*), list(DISTINCT patient_id)
        FROM (
            SELECT patient_id, payer_id::VARCHAR AS payer, date_trunc('month', service_date)::DATE AS served
            FROM {current_claims}
        )
        WHERE patient_id IS NOT NULL AND served IS NOT NULL
        GROUP BY CUBE (payer, served)
    """
    exact = {row[:3]: row[3:] for row in run_sql(source_dir, query)[1]}
    rows = jobs.approx_patient_counts(spark, source_dir, target).collect()
    assert len(rows) == len(exact)
    for row in rows:
        claim_count, patient_ids = exact[row[:3]]
        assert (row.claim_count, row.approx_patients) == (
            claim_count,
            pytest.approx(len(patient_ids), rel=0.05, abs=1),
        )
    quarter_df = spark.table("mart_clinical.patient_sketches").filter(
        "service_month >= '2025-10-01'"
    )
    patient_ids = {
        patient_id
        for month in (10, 11, 12)
        for patient_id in exact["MONTH", None, date(2025, month, 1)][1]
    }
    assert quarter_df.agg(
        *reach.sketch_count_aggregates()
    ).first().approx_patients == pytest.approx(len(patient_ids), rel=0.05)
