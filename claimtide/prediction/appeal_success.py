"""Appeal success model: predicts from a denial's own attributes whether an appeal will overturn it."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, when

from claimtide.functions.money import zero_if_null
from claimtide.prediction import linear

_CATEGORICAL_FEATURES = ("payer_id", "denial_reason_code", "denial_category")
FEATURES = (*_CATEGORICAL_FEATURES, "size")


def with_features(denials: DataFrame) -> DataFrame:
    """Return one row per dated denial with its features and the ``was_overturned`` label (null if undecided).

    Conflicting feature values across a denial's rows are resolved independently of appeal status.
    """
    status = col("appeal_status")
    return (
        denials.filter(isnotnull("denial_date"))
        .groupBy("denial_id")
        .agg(
            F.min("denial_date").alias("denial_date"),
            zero_if_null(F.max("denied_amount")).alias("denied_amount"),
            bool_or(
                when(status.isin("OVERTURNED", "UPHELD"), col("is_recovered"))
            ).alias("was_overturned"),
            *(F.min(name).alias(name) for name in _CATEGORICAL_FEATURES),
        )
        .withColumn("size", linear.log_scale_bucket("denied_amount"))
    )


def fit(denials: DataFrame) -> PipelineModel:
    """Train on the labeled denials from :func:`with_features`."""
    return linear.fit_classifier(
        denials.filter(isnotnull("was_overturned")), FEATURES, "was_overturned"
    )


def score(model: PipelineModel, denials: DataFrame) -> DataFrame:
    """Add ``overturn_probability`` and ``expected_recovery``, which is used to rank appeals."""
    scored = linear.with_probability(model, denials, "overturn_probability")
    return scored.withColumn(
        "expected_recovery", col("overturn_probability") * col("denied_amount")
    )
