"""Token counting backed by a persistent cache keyed by content and tokenizer."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    octet_length,
    sha2,
    unhex,
)
from pyspark.sql.types import StructType

from claimtide.llm.bloom import might_contain
from claimtide.llm.tokenizing import Tokenizer
from claimtide.operators.joins import attach
from claimtide.session import materialize_as_parquet
from claimtide.sources.storage import GrowingTable

_CACHE_SCHEMA = "content_digest binary, tokenizer_digest string, n_tokens bigint"


class TokenCountCache:
    """Persistent token counts, keyed by the digests of the normalized content and the tokenizer version.

    Appends are visible only once committed, so an interrupted run leaves the cache unchanged. Each append
    writes its own directory, prefixed with the tokenizer version, so concurrent runs are safe and lookups
    skip the files of other tokenizers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = GrowingTable(spark, path, StructType.fromDDL(_CACHE_SCHEMA))

    def counts(self, tokenizer: Tokenizer) -> DataFrame:
        """Read ``content_digest`` and ``n_tokens`` for this tokenizer version. Concurrent runs may leave duplicates."""
        labels = {
            label
            for label in self.table.labels()
            if label.startswith(tokenizer.version)
        }
        return (
            self.table.read(labels)
            .filter(col("tokenizer_digest") == tokenizer.version)
            .drop("tokenizer_digest")
        )

    def add(self, contents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
        """Tokenize each ``content``, append its count, and return the new rows in the schema of :meth:`counts`."""
        version = lit(tokenizer.version)
        n_tokens = tokenizer.count("content")
        label = f"{tokenizer.version}.{uuid.uuid4().hex}"
        self.table.append(
            contents.select(
                "content_digest",
                version.alias("tokenizer_digest"),
                n_tokens.alias("n_tokens"),
            ),
            label,
        )
        return self.table.read([label]).drop("tokenizer_digest")


def count_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    cache: TokenCountCache,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, UTF-8 text size ``n_bytes`` and token count ``n_tokens``.

    The cache is read once and joined against digests only. Texts are scanned again only if there are cache
    misses; map-side aggregation then keeps one text per digest before the shuffle, and duplicate content is
    tokenized only once. When most digests hit, a bounded-size Bloom filter of the misses drops nearly all
    cached texts before that shuffle, and a semi join removes the false positives.

    Null text is treated as empty. The output has one row per input row, including duplicates and null keys.
    Empty input returns no rows and leaves the cache unchanged. Other columns are ignored.
    """
    contents = documents.select(
        col(key).alias("key"),
        coalesce(octet_length(text), lit(0)).cast("bigint").alias("n_bytes"),
        tokenizer.normalized(text).alias("content"),
    ).withColumn("content_digest", unhex(sha2("content", 256)))
    digests = materialize_as_parquet(contents.drop("content"))
    joined = (
        digests.select("content_digest")
        .distinct()
        .join(cache.counts(tokenizer), "content_digest", "left")
    )
    cache_lookup = materialize_as_parquet(
        joined.groupBy("content_digest").agg(F.min("n_tokens").alias("n_tokens"))
    )
    counts = cache_lookup.dropna()
    misses = cache_lookup.filter(isnull("n_tokens")).drop("n_tokens")
    n_hits, n_misses = cache_lookup.agg(
        count("n_tokens"), count_if(isnull("n_tokens"))
    ).first()
    if 0 < n_misses < n_hits:
        is_possible_miss = might_contain("content_digest", misses.toDF("key"))
        contents = contents.withColumn("is_new", is_possible_miss).filter("is_new")
    if n_misses:
        deduplicated = contents.groupBy("content_digest").agg(
            any_value("content").alias("content")
        )
        counts = counts.union(
            cache.add(
                deduplicated.join(misses, "content_digest", "left_semi"), tokenizer
            )
        )
    return attach(digests, counts, ["content_digest"]).select(
        col("key").alias(key), "n_bytes", "n_tokens"
    )
