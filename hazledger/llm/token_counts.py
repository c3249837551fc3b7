"""Count tokens per document without materialising token ids.

The tokenizer model runs once per distinct pre-token in the corpus. The resulting counts are joined to each
document's pre-token frequencies and summed. The most frequent pre-tokens, which would be hot keys in that join,
are broadcast and joined map-side; the rest use a shuffle join. The broadcast cutoff does not affect the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from hazledger.llm.arrays import split_batches, count_codes, build_list_array
from hazledger.llm.documents import document_id, stored, sanitize_text
from hazledger.llm.pretokens import PreTokenizer, broadcast_tokenizer
from hazledger.operators.joins import join_skewed

# Limits on the number of broadcast pre-tokens and on the size of each in bytes.
MAX_COMMON, MAX_COMMON_BYTES = 250_000, 64
FREQUENCIES_SCHEMA = "doc_id long, n_bytes long, common_tokens long, rare array<struct<pretoken string, frequency long>>"
Batches = Iterator[pa.RecordBatch]


def build_pretoken_table(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each distinct `pretoken` in the corpus with its `frequency` and its token count (`pieces`)."""
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    texts_df = docs.select(sanitize_text().alias("text"))
    partial_counts_df = texts_df.mapInArrow(
        partial(_count_pretokens, tokenizer), "pretoken string, frequency long"
    )
    counts_df = partial_counts_df.groupBy("pretoken").agg(
        F.sum("frequency").alias("frequency")
    )
    return counts_df.mapInArrow(
        partial(_count_pieces, tokenizer),
        "pretoken string, frequency long, pieces long",
    )


def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_common: int = MAX_COMMON
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row, using a `tokenizers` file.

    No BOS or EOS tokens are added. Null and empty texts have zero tokens. A special token that appears literally
    in a text counts as one token.
    """
    spark = docs.sparkSession
    pretokens_df = stored(build_pretoken_table(docs, tokenizer_file), "pretokens")
    common = spark.sparkContext.broadcast(_get_most_frequent(pretokens_df, max_common))
    frequencies_df = docs.select(
        document_id(), sanitize_text().alias("text")
    ).mapInArrow(
        partial(
            _compute_document_frequencies,
            broadcast_tokenizer(spark, tokenizer_file),
            common,
        ),
        FREQUENCIES_SCHEMA,
    )
    # Materialise to keep the generated row ids stable; they are the only way to distinguish duplicate rows.
    frequencies_df = stored(
        frequencies_df.withColumn("row", monotonically_increasing_id()), "frequencies"
    )
    rare_df = join_skewed(
        frequencies_df.select("row", inline("rare")),
        pretokens_df.select("pretoken", "pieces"),
        "pretoken",
    )
    rare_counts_df = rare_df.groupBy("row").agg(
        expr("sum(frequency * pieces) AS rare_tokens")
    )
    return frequencies_df.join(rare_counts_df, "row", "left").selectExpr(
        "doc_id", "n_bytes", "common_tokens + coalesce(rare_tokens, 0) AS n_tokens"
    )


def _get_most_frequent(pretokens_df: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` frequent pre-tokens, taking whole bins of a log-scale histogram (fewer than 256 bins)."""
    short_pretokens_df = pretokens_df.where(
        octet_length("pretoken") <= MAX_COMMON_BYTES
    )
    binned_df = short_pretokens_df.withColumn("step", floor(4 * log2("frequency")))
    selected_bins = []
    for bin_id, count in sorted(
        binned_df.groupBy("step").count().collect(), reverse=True
    ):
        limit -= count
        if limit >= 0:
            selected_bins.append(bin_id)
    return (
        binned_df.where(col("step").isin(selected_bins))
        .select("pretoken", "pieces")
        .toArrow()
    )


def _count_pretokens(definition: Broadcast, batches: Batches) -> Batches:
    tokenizer = PreTokenizer(definition.value)
    for chunk in split_batches(batches, "text"):
        codes, pretokens = tokenizer.split(chunk["text"])
        frequencies = np.bincount(codes.flatten().to_numpy(), minlength=len(pretokens))
        yield pa.record_batch({"pretoken": pretokens, "frequency": frequencies})


def _count_pieces(definition: Broadcast, batches: Batches) -> Batches:
    tokenizer = PreTokenizer(definition.value)
    for batch in batches:
        piece_counts = map(
            tokenizer.count_pieces, batch["pretoken"].to_numpy(zero_copy_only=False)
        )
        yield batch.append_column("pieces", pa.array(piece_counts, pa.int64()))


def _compute_document_frequencies(
    definition: Broadcast, common: Broadcast, batches: Batches
) -> Batches:
    """Yield each document's token count for common pre-tokens and the frequencies of its remaining pre-tokens."""
    tokenizer = PreTokenizer(definition.value)
    lookup_table = common.value
    for chunk in split_batches(batches, "text"):
        codes, pretokens = tokenizer.split(chunk["text"])
        doc_indices, pretoken_codes, frequencies = count_codes(codes)
        piece_counts = (
            lookup_table["pieces"]
            .take(pc.index_in(pretokens, lookup_table["pretoken"]))
            .fill_null(-1)
            .to_numpy()[pretoken_codes]
        )
        is_rare = piece_counts < 0
        common_counts = np.bincount(
            doc_indices,
            np.where(is_rare, 0, frequencies * piece_counts),
            chunk.num_rows,
        )
        rare_entries = pa.StructArray.from_arrays(
            [pretokens.take(pretoken_codes[is_rare]), frequencies[is_rare]],
            ["pretoken", "frequency"],
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
                "common_tokens": common_counts.astype(np.int64),
                "rare": build_list_array(
                    np.searchsorted(
                        doc_indices[is_rare], np.arange(chunk.num_rows + 1)
                    ),
                    rare_entries,
                ),
            }
        )
