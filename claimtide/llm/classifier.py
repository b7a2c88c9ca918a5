"""Document quality scoring with a factorization machine.

Features consist of structural statistics, hashed words and hashed metadata. The model is trained on
a bounded sample of labelled documents. Its size is fixed by the number of hash buckets, so it can be
broadcast to score documents without a shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from xxhash import xxh32_intdigest

from claimtide.functions import ColumnOrName
from claimtide.llm.batches import (
    map_batches,
    lengths_to_offsets,
    iter_slices,
    sanitize_text,
)
from claimtide.llm.factorization import Machine, SparseRows, Training
from claimtide.llm.measures import Tokens, measure_texts
from claimtide.llm.sampling import bounded_sample
from claimtide.operators.versions import first_row_per_key
from claimtide.session import materialize_as_parquet
from claimtide.sources.storage import SnapshotTable

# Structural statistics, each computed as log1p(numerator / denominator). Lexical diversity uses
# a ratio of logarithms because the plain type-token ratio decreases with text length.
_RATIOS = (
    ("word_chars", "n_words"),
    ("n_words", "n_lines"),
    ("n_symbols", "n_words"),
    ("n_repeat_words", "n_words"),
    ("log_n_distinct_words", "log_n_words"),
    ("n_top_word", "n_words"),
    ("n_doubled_words", "n_words"),
    ("n_letter_words", "n_words"),
    ("n_upper_words", "n_words"),
    ("n_digits", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_bullet_lines", "n_lines"),
    ("n_ellipsis_lines", "n_lines"),
)
_WORD_BUCKETS = 2**15
_METADATA_BUCKETS = 2**10

_WORD_FEATURE_OFFSET = len(_RATIOS)
_METADATA_FEATURE_OFFSET = _WORD_FEATURE_OFFSET + _WORD_BUCKETS
_N_FEATURES = _METADATA_FEATURE_OFFSET + _METADATA_BUCKETS

# Saved with each model, since its parameters are only valid for the feature layout used in training.
_LAYOUT = f"{', '.join(map('/'.join, _RATIOS))}, {_WORD_BUCKETS} words, {_METADATA_BUCKETS} metadata"

# Statistics are scaled by their training standard deviation, with a floor for near-constant features.
# Z-scores are clipped so that a single outlier cannot dominate its interaction terms.
_MIN_STDDEV = 0.05
_MAX_Z_SCORE = 5.0


@dataclass(frozen=True)
class FeatureInputs:
    """The text column and categorical metadata expressions used for feature extraction."""

    text: str = "text"
    metadata: Sequence[Column] = ()

    def map_features(
        self, transform: Callable[[SparseRows], pa.Array], return_type: str
    ) -> Column:
        """Extract document features one slice at a time and apply ``transform`` to each slice."""
        hashes = (
            xxhash64(lit(index), value) for index, value in enumerate(self.metadata)
        )
        document = struct(
            sanitize_text(self.text).alias("text"),
            array(*hashes).cast("array<long>").alias("metadata"),
        )

        def kernel(documents: pa.StructArray) -> pa.Array:
            texts, metadata = documents.flatten()
            return pa.concat_arrays(
                [
                    transform(_extract_features(texts[chunk], metadata[chunk]))
                    for chunk in iter_slices(texts)
                ]
            )

        return map_batches(document, kernel, return_type)


@dataclass(frozen=True)
class QualityModel:
    """A factorization machine trained on ``n_examples``, with each statistic's mean and standard deviation."""

    machine: Machine
    means: np.ndarray
    spreads: np.ndarray
    n_examples: int

    def scaled(self, rows: SparseRows) -> SparseRows:
        """Return the rows with their structural statistics converted to clipped z-scores."""
        values = rows.values.astype(np.float64)
        z_scores = (_get_statistic_features(rows) - self.means) / self.spreads
        values[rows.features < _WORD_FEATURE_OFFSET] = z_scores.clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        ).ravel()
        return replace(rows, values=values)


_UNTRAINED_MODEL = QualityModel(
    Machine(np.zeros(1), np.zeros(_N_FEATURES), np.zeros((0, _N_FEATURES))),
    means=np.zeros(len(_RATIOS)),
    spreads=np.ones(len(_RATIOS)),
    n_examples=0,
)


def size_class(text: ColumnOrName) -> Column:
    """Return the bit length of the text's size in bytes, a metadata feature available for every document."""
    return length(F.bin(coalesce(octet_length(text), lit(0))))


def fit(
    documents: DataFrame,
    labels: DataFrame,
    inputs: FeatureInputs = FeatureInputs(),
    key: str = "doc_id",
    label_col: str = "quality",
    max_examples: int = 5000,
    config: Training = Training(),
) -> QualityModel:
    """Train a model to predict ``label_col`` from up to ``max_examples`` labelled documents, sampled by key hash.

    Only features are collected to the driver, and their size is bounded by the bucket count regardless of text
    length. Labels that are not 0 or 1, or match no document, are ignored. Duplicate keys become one example
    with the mean of their labels. With no examples, the model scores every document 0.5.
    """
    targets = labels.select(
        col(key).alias("key"), col(label_col).cast("double").alias("label")
    )
    targets = (
        targets.filter(col("label").isin(0, 1))
        .groupBy("key")
        .agg(avg("label").alias("label"))
    )
    keyed_docs = documents.select(col(key).alias("key"), struct("*").alias("row"))
    sampled_targets = materialize_as_parquet(
        bounded_sample(
            materialize_as_parquet(targets.join(keyed_docs, "key", "left_semi")),
            "key",
            max_examples,
        )
    )
    sampled_docs = keyed_docs.join(
        broadcast(sampled_targets), "key", "left_semi"
    ).select("row.*")
    features = inputs.map_features(
        _to_arrow_struct, "features array<int>, values array<float>"
    )
    featurized = sampled_docs.select(col(key).alias("key"), features.alias("example"))
    examples = first_row_per_key(featurized, ["key"], [xxhash64("example")]).join(
        broadcast(sampled_targets), "key"
    )
    table = examples.select("key", "label", "example.*").toArrow().sort_by("key")
    if not table.num_rows:
        return _UNTRAINED_MODEL
    offsets = lengths_to_offsets(pc.list_value_length(table["features"]).to_numpy())
    sparse_rows = SparseRows(
        offsets,
        *(pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")),
    )
    statistics = _get_statistic_features(sparse_rows)
    model = replace(
        _UNTRAINED_MODEL,
        means=statistics.mean(axis=0),
        spreads=statistics.std(axis=0).clip(_MIN_STDDEV),
    )
    machine = Machine.fit(
        model.scaled(sparse_rows), table["label"].to_numpy(), _N_FEATURES, config
    )
    return replace(model, machine=machine, n_examples=table.num_rows)


def save(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Save ``model`` to ``path`` as one Parquet row. An interrupted write leaves the previous model intact."""
    arrays = vars(model.machine) | {"means": model.means, "spreads": model.spreads}
    row = {name: [values.ravel()] for name, values in arrays.items()}
    row |= {"n_examples": [model.n_examples], "layout": [_LAYOUT]}
    SnapshotTable(spark, path).replace(spark.createDataFrame(pa.table(row)))


def load(spark: SparkSession, path: str) -> QualityModel:
    """The model last saved at ``path``. One that was fitted on other features is refused."""
    row = SnapshotTable(spark, path).read().first()
    if row.layout != _LAYOUT:
        raise ValueError(
            f"The model at {path} was fitted on other features and must be fitted again: {row.layout}"
        )
    machine = Machine(
        np.array(row.bias),
        np.array(row.weights),
        np.reshape(row.factors, (-1, _N_FEATURES)),
    )
    return QualityModel(
        machine, np.array(row.means), np.array(row.spreads), row.n_examples
    )


def score(model: QualityModel, inputs: FeatureInputs = FeatureInputs()) -> Column:
    """Return the predicted probability of label 1. ``inputs`` must match those used in training.

    Null text is scored as an empty string, and null metadata is treated as its own category. Identical
    rows get identical scores.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)

    def predict(rows: SparseRows) -> pa.Array:
        return pa.array(
            broadcast_model.value.machine.probabilities(
                broadcast_model.value.scaled(rows)
            )
        )

    return inputs.map_features(predict, "double")


def filter_by_quality_score(
    documents: DataFrame,
    model: QualityModel,
    threshold: float,
    inputs: FeatureInputs = FeatureInputs(),
) -> DataFrame:
    """Keep rows scoring at least ``threshold``, preserving all columns. An untrained model keeps every row."""
    if not model.n_examples:
        return documents
    scored = documents.select(
        struct("*").alias("row"), score(model, inputs).alias("score")
    )
    return scored.filter(col("score") >= threshold).select("row.*")


def _extract_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build sparse rows of structural statistics, hashed word features with unit L2 norm, and hashed metadata."""
    texts = texts.cast(pa.string())
    words = Tokens.words(texts)
    row_offsets = np.arange(len(texts) + 1) * _N_FEATURES
    metrics = measure_texts(words, Tokens.lines(texts))
    metrics |= {
        f"log_{name}": np.log1p(metrics[name])
        for name in ("n_words", "n_distinct_words")
    }
    statistics = np.log1p(
        np.column_stack(
            [metrics[num] / np.maximum(metrics[denom], 1) for num, denom in _RATIOS]
        )
    )

    lowercase_vocab = pc.utf8_lower(words.vocabulary).cast(pa.binary()).to_pylist()
    buckets = (
        np.fromiter(map(xxh32_intdigest, lowercase_vocab), np.int64) % _WORD_BUCKETS
    )
    word_indices, counts = np.unique(
        row_offsets[words.owners] + _WORD_FEATURE_OFFSET + buckets[words.codes],
        return_counts=True,
    )
    categories = (
        metadata.flatten().to_numpy().reshape(len(texts), -1) % _METADATA_BUCKETS
    )
    metadata_indices = np.unique(
        row_offsets[:-1, None] + _METADATA_FEATURE_OFFSET + categories
    )

    indices = np.concatenate(
        [
            (row_offsets[:-1, None] + np.arange(_WORD_FEATURE_OFFSET)).ravel(),
            word_indices,
            metadata_indices,
        ]
    )
    term_freqs = counts / words.counts[word_indices // _N_FEATURES]
    values = np.concatenate(
        [statistics.ravel(), np.sqrt(term_freqs), np.ones(len(metadata_indices))],
        dtype=np.float32,
    )
    order = np.argsort(indices, kind="stable")
    return SparseRows(
        np.searchsorted(indices[order], row_offsets),
        indices[order] % _N_FEATURES,
        values[order],
    )


def _get_statistic_features(rows: SparseRows) -> np.ndarray:
    return (
        rows.values[rows.features < _WORD_FEATURE_OFFSET]
        .reshape(len(rows), -1)
        .astype(np.float64)
    )


def _to_arrow_struct(rows: SparseRows) -> pa.Array:
    arrays = [
        pa.ListArray.from_arrays(rows.bounds, values)
        for values in (rows.features.astype(np.int32), rows.values)
    ]
    return pa.StructArray.from_arrays(arrays, ["features", "values"])
