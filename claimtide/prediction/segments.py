"""Payer segmentation by denial rate, days to pay and paid ratio."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, get, lit, stddev_pop

from claimtide.functions.dates import days_between
from claimtide.functions.money import ratio
from claimtide.session import materialize
from claimtide.staging.enrich import with_denial_history

FEATURES = ("denial_rate", "avg_days_to_pay", "paid_ratio")

# Seeded sampling depends on row position, so fix the partitioning to be reproducible across session configs.
_PAYER_PARTITIONS = 4


def build_payer_features(
    claims: DataFrame, denials: DataFrame, min_claims: int = 20
) -> DataFrame:
    """Aggregate paid claims into clustering features for each payer with at least ``min_claims`` of them."""
    paid_claims = claims.dropna(
        subset=["payer_id", "billed_date", "paid_date", "paid_amount"]
    )
    return (
        with_denial_history(paid_claims.filter(col("billed_amount") > 0), denials)
        .groupBy("payer_id")
        .agg(
            F.count("*").alias("claim_count"),
            ratio(count_if("has_been_denied"), F.count("*")).alias("denial_rate"),
            avg(days_between("billed_date", "paid_date")).alias("avg_days_to_pay"),
            ratio(F.sum("paid_amount"), F.sum("billed_amount")).alias("paid_ratio"),
        )
        .filter(col("claim_count") >= min_claims)
    )


def with_segment(
    payers: DataFrame, num_segments: int = 4, num_restarts: int = 3
) -> DataFrame:
    """Add ``segment``, the k-means cluster of the standardized features, numbered by ascending denial rate.

    K-means can converge to a poor local optimum, so the lowest-cost model of several seeded runs is used.
    """
    payers = materialize(
        payers.repartition(_PAYER_PARTITIONS, "payer_id").sortWithinPartitions(
            "payer_id"
        )
    )
    count, *stats = payers.agg(
        F.count("*"), *(array(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    if not count:
        return payers.withColumn("segment", lit(1))
    scaled = [
        (col(name) - mean) / (stddev or 1)
        for name, (mean, stddev) in zip(FEATURES, stats)
    ]
    features_df = payers.withColumn("features", array_to_vector(array(*scaled)))
    # Only the row solver handles fewer distinct payers than segments.
    candidates = (
        KMeans(k=num_segments, seed=seed, solver="row").fit(features_df)
        for seed in range(num_restarts)
    )
    model = min(
        candidates,
        key=lambda candidate: round(candidate.summary.trainingCost / count, 9),
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) + 1 for centroid in centroids])
    return model.transform(features_df).select(
        *payers.columns, get(segment_ids, "prediction").alias("segment")
    )
