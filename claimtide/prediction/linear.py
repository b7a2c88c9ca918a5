"""Linear models over categorical features.

Feature hashing keeps the model size fixed for any number of payers and plans, and null or unseen
values need no special handling. Examples with identical features are aggregated into weighted
rows before training.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lit, rint

from claimtide.functions import ColumnOrName
from claimtide.functions.money import rounded_score, signed_log
from claimtide.session import materialize

_NUM_HASHED_FEATURES = 2**15

# Maximum optimizer iterations. Training usually converges within a few hundred, so reaching this
# limit indicates a problem and raises an error instead of publishing an unconverged model.
_RUNAWAY_PASSES = 10_000

# L2 penalty that shrinks a category's coefficient toward zero until it has a few dozen examples.
_REGULARIZATION_STRENGTH = 5.0


def log_scale_bucket(value: ColumnOrName) -> Column:
    """Bucket a number on a signed log scale, with each bucket spanning a factor of about three."""
    return rint(signed_log(value)).cast("int")


def fit_classifier(
    examples: DataFrame, features: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression to the boolean column ``label_col``."""
    merged = examples.groupBy(
        *features, col(label_col).cast("double").alias("label")
    ).agg(F.count("*").alias("weight"))
    return _fit(
        LogisticRegression(family="binomial"), merged, features, prior_labels=[0.0, 1.0]
    )


def fit_regressor(
    examples: DataFrame, features: Sequence[str], label_col: str, prior: float
) -> PipelineModel:
    """Fit a least-squares regression to ``label_col``. With no examples, the model predicts ``prior``."""
    # Average as a decimal so the result does not depend on row order.
    mean_label = avg(col(label_col).cast("decimal(11,6)")).cast("double")
    merged = examples.groupBy(*features).agg(
        mean_label.alias("label"), F.count("*").alias("weight")
    )
    return _fit(
        LinearRegression(solver="l-bfgs"), merged, features, prior_labels=[prior]
    )


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the classifier's positive-class probability as ``output_col``."""
    probability = rounded_score(vector_to_array(col("probability"))[1], 4)
    return model.transform(df).select(*df.columns, probability.alias(output_col))


def evaluate_classifier(
    scored: DataFrame, label_col: str, probability_col: str
) -> dict[str, float | None]:
    """Return the row count, ROC AUC and Brier score for the labeled rows."""
    labeled = scored.select(
        col(label_col).cast("double").alias("label"),
        col(probability_col).alias("chance"),
    ).dropna()
    error = col("label") - col("chance")
    count, positive_rate, brier = labeled.agg(
        F.count("*"), avg("label"), avg(error * error)
    ).first()
    has_both_classes = count > 0 and 0 < positive_rate < 1
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="chance").evaluate(labeled)
        if has_both_classes
        else None
    )
    return {"held_out_rows": count, "area_under_roc": auc, "brier_score": brier}


def _fit(
    learner: Estimator,
    merged: DataFrame,
    features: Sequence[str],
    prior_labels: list[float],
) -> PipelineModel:
    # Add one pseudo-observation with null features per prior label, so the fit is defined with little or no data.
    priors = merged.sparkSession.range(1, numPartitions=1).select(
        explode(lit(prior_labels)).alias("label"), lit(1).alias("weight")
    )
    train_df = materialize(
        merged.sortWithinPartitions(merged.columns).unionByName(
            priors, allowMissingColumns=True
        )
    )
    reg_param = _REGULARIZATION_STRENGTH / train_df.agg(F.sum("weight")).first()[0]
    learner.setParams(
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        maxIter=_RUNAWAY_PASSES,
    )
    hasher = FeatureHasher(
        inputCols=list(features),
        categoricalCols=list(features),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    model = Pipeline(stages=[hasher, learner]).fit(train_df)
    if model.stages[-1].summary.totalIterations >= _RUNAWAY_PASSES:
        raise RuntimeError(f"The model did not converge in {_RUNAWAY_PASSES} passes")
    return model
