"""Pack documents into fixed-length training sequences, splitting only those that exceed the length."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from claimtide.llm import bins
from claimtide.llm.batches import lengths_to_offsets
from claimtide.llm.groups import GroupSplit
from claimtide.llm.tokenizing import ID_BYTES, Tokenizer
from claimtide.session import materialize_as_parquet

# Number of low bits in a sequence id that hold its index within the pool. The high bits hold the pool id.
_SEQUENCE_BITS = 22


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int,
    eos_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_id`` and split the result into chunks of ``capacity`` tokens.

    Returns ``key``, the chunk index as ``piece``, its token offset in the document as ``start``, its
    ``length`` and its packed ``ids``. Only a document's last chunk can be shorter. A null or empty text
    gives one chunk containing the EOS token. Duplicate rows and rows with null keys are also chunked.
    Other columns are ignored.
    """

    def split_into_chunks(packed_ids: pa.Array) -> pa.Array:
        bytes_per_chunk = capacity * ID_BYTES
        packed_eos = eos_id.to_bytes(ID_BYTES, "little")
        ids_with_eos = (ids + packed_eos for ids in packed_ids.to_pylist())
        return pa.array(
            [
                [
                    ids[start : start + bytes_per_chunk]
                    for start in range(0, len(ids), bytes_per_chunk)
                ]
                for ids in ids_with_eos
            ]
        )

    return (
        documents.select(
            col(key).alias("key"),
            tokenizer.map_ids(text, split_into_chunks, "array<binary>").alias("pieces"),
        )
        .select("key", posexplode("pieces").alias("piece", "ids"))
        .select(
            col("key").alias(key),
            "piece",
            (col("piece").cast("bigint") * capacity).alias("start"),
            (length("ids") / ID_BYTES).cast("bigint").alias("length"),
            "ids",
        )
    )


def pack_sequences(
    chunks: DataFrame, capacity: int, key: str = "doc_id", pool_size: int = 2**15
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, heuristically minimizing the number of sequences.

    Chunks are hash-partitioned into pools of about ``pool_size``, so pools have similar length
    distributions regardless of source. One task packs each pool with best-fit bin packing, refined by
    swaps. Pools do not share sequences, which wastes less than one of the thousands of sequences in each.

    Every chunk is assigned once and keeps its columns, except that existing assignments are overwritten.
    Length ties are broken by key and ``piece``, so input partitioning does not affect the result.
    Duplicate and null keys are packed normally, and any pool they make oversized is split. Empty input
    gives no rows. A length that is null or outside 1 to ``capacity`` raises an error.
    """
    if not 0 < pool_size <= 2 ** (_SEQUENCE_BITS - 2):
        raise ValueError(
            f"pool_size must lie between 1 and {2 ** (_SEQUENCE_BITS - 2)}, got {pool_size}"
        )
    row = struct("*").alias("row")
    materialized = materialize_as_parquet(
        chunks.drop("sequence_id", "offset").select(
            row, monotonically_increasing_id().alias("n")
        )
    )
    n_pools = max(1, -(-materialized.count() // pool_size))
    pooled = materialized.withColumn(
        "pool", pmod(xxhash64(col("row")[key], "row.piece"), lit(n_pools))
    )
    salted = GroupSplit(pooled, "pool", 2 * pool_size).deal(pooled, col("n"))

    def pack_pool(pool_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = table.sort_by(
            [(f".row.{name}", "ascending") for name in (key, "piece")]
        )["row"].combine_chunks()
        bin_ids, offsets = _assign_bins(
            rows.field("length").fill_null(0).to_numpy(), capacity
        )
        base_id = pool_key[0].as_py() << _SEQUENCE_BITS
        return pa.table(
            {"row": rows, "sequence_id": base_id + bin_ids, "offset": offsets}
        )

    schema = (
        StructType([materialized.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    pools = salted.select(
        "row", (col("part") * n_pools + col("pool")).alias("pool")
    ).groupBy("pool")
    return pools.applyInArrow(pack_pool, schema).select(
        "row.*", "sequence_id", "offset"
    )


def _assign_bins(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and its offset within that bin."""
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    packed_bins = bins.pack_bins(lengths.tolist(), capacity)
    order = np.concatenate(packed_bins)
    counts = [len(items) for items in packed_bins]
    bin_ids = np.repeat(np.arange(len(packed_bins)), counts)
    offsets = lengths_to_offsets(lengths[order])
    inverse_order = np.argsort(order)
    return (
        bin_ids[inverse_order],
        (offsets[:-1] - offsets[lengths_to_offsets(counts)[bin_ids]])[inverse_order],
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its packed ``ids`` and the chunk start ``offsets`` for attention masks."""
    chunks = sort_array(collect_list(struct("offset", "ids")))
    concatenated_ids = aggregate(
        chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return assigned_chunks.groupBy("sequence_id").agg(
        concatenated_ids.alias("ids"), chunks["offset"].alias("offsets")
    )
