"""Read and write token ids as ORC files sorted by ascending `doc_id`.

A token folder contains `tokens`, with one ORC file per shard of the id range, and `shards`, a small table of each
shard's start offset in the global token stream. `shards` is written last, so a folder without it is incomplete.
ORC stores ids and list lengths with integer run-length encoding. Spark splits reads at stripe boundaries, and
lookups by id skip stripes and row groups using min/max statistics and a Bloom filter.

A null or empty text is stored as just the end-of-sequence id. Rows with a null id sort last. Rows with duplicate
ids are all kept and ordered by a hash of their text, so the stream does not depend on the input partitioning.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    spark_partition_id,
    xxhash64,
)

from hazledger.llm.arrays import split_batches, get_list_offsets, build_list_array
from hazledger.llm.documents import document_id, shuffles_freed, sanitize_text
from hazledger.llm.pretokens import PreTokenizer, broadcast_tokenizer

TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
SHARDS_SCHEMA = (
    "shard int, first_id long, last_id long, n_docs long, n_tokens long, start long"
)
# Limit the size of the shard table: its running total is computed in one task, and it is broadcast on read.
MAX_SHARDS = 1_000_000


@dataclass(frozen=True)
class OrcLayout:
    """Stripe size, index and compression settings for the ORC writer."""

    stripe_bytes: int = 16 * 2**20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | float]:
        return {
            "compression": self.compression,
            "orc.stripe.size": self.stripe_bytes,
            # Each row is a whole document, so the writer must check the stripe size more often than by default.
            "orc.rows.between.memory.checks": 1000,
            "orc.create.index": "true",
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
            # Use RLE v2 and bit-pack ids at the minimum width.
            "orc.write.format": "0.12",
            "orc.encoding.strategy": "COMPRESSION",
        }


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Encode every text with a `tokenizers` file, append `end_id`, and write a new token folder."""
    spark = docs.sparkSession
    if int(spark.conf.get("spark.sql.shuffle.partitions")) > MAX_SHARDS:
        raise ValueError(
            f"a token folder has one shard per shuffle partition, and at most {MAX_SHARDS}"
        )
    # The last two keys avoid skew by letting range partitioning split rows that share an id.
    sort_keys = [asc_nulls_last("doc_id"), "content", "origin"]
    texts_df = docs.select(
        document_id(),
        sanitize_text().alias("text"),
        spark_partition_id().alias("origin"),
    )
    sorted_df = (
        texts_df.withColumn("content", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encoded_df = sorted_df.select(
        "doc_id", spark_partition_id().alias("shard"), "text"
    ).mapInArrow(
        partial(_encode_shard, broadcast_tokenizer(spark, tokenizer_file), end_id),
        TOKENS_SCHEMA,
    )
    with shuffles_freed(spark):
        encoded_df.write.options(**layout.options()).orc(f"{folder}/tokens")

    shards_df = (
        _tokens(spark, folder)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards_df.withColumn("start", start_offset).write.orc(f"{folder}/shards")


def read_tokens(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, stream offset (`start`), `n_tokens` and `ids`, optionally filtered by id."""
    tokens_df = _tokens(spark, folder)
    if doc_ids is not None:
        tokens_df = tokens_df.where(col("doc_id").isin(list(doc_ids)))
    shard_offsets_df = broadcast(read_shards(spark, folder).select("shard", "start"))
    return tokens_df.join(shard_offsets_df, "shard").selectExpr(
        "doc_id", "start + offset AS start", "n_tokens", "ids"
    )


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's id range, size and `start` offset in the token stream."""
    return spark.read.schema(SHARDS_SCHEMA).orc(f"{folder}/shards")


def compute_checksums(tokens_df: DataFrame) -> DataFrame:
    """Replace `ids` in `read_tokens` output with `ids_crc32`, their CRC-32 as little-endian 32-bit integers."""
    return tokens_df.mapInArrow(
        _checksum_batches, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def _checksum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "ids"):
        values, offsets = chunk["ids"].flatten().to_numpy().astype(
            "<u4"
        ), get_list_offsets(chunk["ids"])
        checksums = [
            zlib.crc32(values[start:stop]) for start, stop in zip(offsets, offsets[1:])
        ]
        yield chunk.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )


def _tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).orc(f"{folder}/tokens")


def _encode_shard(
    definition: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = PreTokenizer(definition.value)
    tokens_written = 0
    for chunk in split_batches(batches, "text"):
        encoded = tokenizer.encode(chunk["text"])
        ids = np.insert(
            encoded.flatten().to_numpy(), get_list_offsets(encoded)[1:], end_id
        )
        offsets = get_list_offsets(encoded) + np.arange(chunk.num_rows + 1)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "shard": chunk["shard"],
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": build_list_array(offsets, ids),
            }
        )
        tokens_written += len(ids)
