"""Remove long repeated passages (exact substring deduplication) using a `SuffixIndex`.

Texts are processed as UTF-8 bytes. A byte is removed if it is covered by a window of `min_match` bytes that also
occurs at another position, in the same document or another. Every occurrence is therefore removed, including those
in duplicate rows. Nothing is removed from null, empty or short texts.

The index returns the tied suffixes. Their windows are verified by comparing bytes, never hashes: the tied suffixes
are fully sorted and scanned in blocks of bounded size, where common prefix lengths to the right and to the left
identify equal windows. No task holds more than one block, however many documents share a passage. A window that
could have a duplicate in another block is forwarded, once per block, to a second scan sorted by the reversed text.
The few windows that are still unresolved after that are grouped individually by content.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    inline,
    lit,
    pmod,
    struct,
    substring,
    transform,
    xxhash64,
)

from hazledger.llm.arrays import split_batches, lengths_to_offsets
from hazledger.llm.documents import (
    ROW_KEY_TYPE,
    bind_once,
    row_key,
    stored,
    sanitize_text,
)
from hazledger.llm.suffix_index import SuffixSampling, SuffixIndex
from hazledger.operators.joins import join_skewed
from hazledger.sources.scratch import create_scratch_folder

# A run of consecutive `windows` starting at byte `first`, with the text `before` and `after` the start of their
# sampled suffix. Null text marks a run that is confirmed to be repeated.
RUN_SCHEMA = f"key {ROW_KEY_TYPE}, first int, windows int, before binary, after binary"
SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
BLOCK_BYTES = 2**20
Batches = Iterator[pa.RecordBatch]


def index_and_remove_repeats(
    docs: DataFrame, sampling: SuffixSampling = SuffixSampling(), batches: int = 4
) -> DataFrame:
    """Index `docs` in the given number of batches to bound the size of each sort, then apply `remove_indexed_repeats`."""
    index = SuffixIndex(
        docs.sparkSession,
        create_scratch_folder(docs.sparkSession, "suffix-index"),
        sampling,
    )
    for batch in range(batches):
        index.add(docs.where(pmod(xxhash64("doc_id"), lit(batches)) == batch))
    return remove_indexed_repeats(docs, index)


def remove_indexed_repeats(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Remove repeated passages from `docs`, all of which must already have been added to `index`.

    Returns each row's `doc_id`, `n_bytes`, maximal removed `spans` as [`start`, `end`) ranges, `kept_bytes`, and
    those bytes decoded as `text`. Partial characters left at a span boundary are replaced with U+FFFD.
    """
    texts = docs.select(row_key(), sanitize_text().cast("binary").alias("text"))
    spans = (
        find_repeated_spans(texts, index)
        .groupBy("key")
        .agg(collect_set(array("start", "end")).alias("spans"))
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept_bytes binary"
    deduplicated = (
        join_skewed(texts, spans, "key", "left")
        .select("key.doc_id", "text", "spans")
        .mapInArrow(_remove_spans, schema)
    )
    return deduplicated.withColumn("text", sanitize_text("kept_bytes"))


def find_repeated_spans(texts: DataFrame, index: SuffixIndex) -> DataFrame:
    """Return byte ranges (`key`, `start`, `end`) whose union covers exactly the repeated windows of `texts`."""
    sampling, confirmed_runs = index.sampling, []
    runs = _add_suffix_context(texts, index.ties(), sampling)
    for backwards in (False, True):
        sort_cols = ["after", "key", "first"]
        sorted_runs = runs.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        scanned = stored(
            sorted_runs.mapInArrow(partial(_scan, sampling, backwards), RUN_SCHEMA),
            "runs",
        )
        confirmed_runs.append(
            scanned.where("after IS NULL").select("key", "first", "windows")
        )
        runs = scanned.where("after IS NOT NULL")

    windows = runs.selectExpr("*", "explode(sequence(0, windows - 1)) AS k").selectExpr(
        "key",
        "first + k AS first",
        f"substring(concat(before, after), k + 1, {sampling.min_match}) AS content",
    )
    duplicate_contents = (
        windows.groupBy("content").count().where("count > 1").select("content")
    )
    duplicate_windows = join_skewed(
        windows, duplicate_contents, "content", "left_semi"
    ).selectExpr("key", "first", "1 AS windows")

    repeated_runs = duplicate_windows.union(confirmed_runs[0]).union(confirmed_runs[1])
    periodic_spans = (
        index.ties()
        .select("position.*")
        .where("periodic > 0")
        .selectExpr("key", "first", "first + periodic")
    )
    spans = repeated_runs.selectExpr(
        "key", "first AS start", f"first + windows + {sampling.min_match - 1} AS end"
    )
    return spans.union(periodic_spans)


def _add_suffix_context(
    texts: DataFrame, ties: DataFrame, sampling: SuffixSampling
) -> DataFrame:
    """Build a `RUN_SCHEMA` row per tied suffix. Positions are collected per document, so its length bounds their count."""
    positions = collect_set(struct("first", "lead", "windows")).alias("places")
    with_positions = join_skewed(
        texts, ties.select("position.*").groupBy("key").agg(positions), "key"
    )

    def build_run(text: Column, pos: Column) -> Column:
        before = substring(text, pos.first + 1, pos.lead)
        after = substring(
            text,
            pos.first + pos.lead + 1,
            pos.windows + (sampling.min_match - 1) - pos.lead,
        )
        return struct(pos.first, pos.windows, before, after)

    runs = bind_once(
        col("text"), lambda text: transform("places", lambda pos: build_run(text, pos))
    )
    return with_positions.select(
        "key", inline(runs).alias("first", "windows", "before", "after")
    )


def _scan(sampling: SuffixSampling, backwards: bool, batches: Batches) -> Batches:
    """Scan sorted runs, yielding those repeated within a block and, with their text reversed, those still unresolved."""
    window_length = sampling.min_match
    depth = sampling.depth
    for block in split_batches(batches, "after", BLOCK_BYTES):
        before, after = block["before"].to_pylist(), block["after"].to_pylist()
        first = block["first"].to_numpy()
        num_windows = block["windows"].to_numpy()
        # One element per window: its run index, its offset within the run, and its number of bytes before the suffix.
        run_index = np.repeat(np.arange(len(after)), num_windows)
        offset = np.arange(len(run_index)) - lengths_to_offsets(num_windows)[run_index]
        lead = np.array([len(text) for text in before])[run_index] - offset

        left_ids = _compute_prefix_classes(
            [text[::-1] for text in before], window_length - depth
        )[run_index, lead]
        right_classes = _compute_prefix_classes(after, window_length)
        right_ids = right_classes[run_index, window_length - lead]
        _, representatives, window_ids, occurrences = np.unique(
            (lead * len(after) + left_ids) * len(after) + right_ids,
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        is_unresolved = np.zeros(len(run_index), bool)
        is_unresolved[representatives] = True
        is_unresolved &= (right_ids == 0) | (
            right_ids == right_classes[-1, window_length - lead]
        )

        for selected, with_text in (
            (occurrences[window_ids] > 1, False),
            (is_unresolved, True),
        ):
            starts = np.flatnonzero(selected & ((offset == 0) | ~np.roll(selected, 1)))
            counts = (
                np.flatnonzero(
                    selected
                    & ((offset == num_windows[run_index] - 1) | ~np.roll(selected, -1))
                )
                + 1
                - starts
            )
            rows = run_index[starts]
            start_offsets = offset[starts]
            new_first = first[rows] + (
                num_windows[rows] - start_offsets - counts
                if backwards
                else start_offsets
            )
            new_before = [None] * len(rows)
            new_after = [None] * len(rows)
            for k, i in enumerate(rows if with_text else ()):
                text, pivot = before[i] + after[i], len(before[i]) + depth
                new_before[k] = text[
                    pivot : start_offsets[k] + counts[k] - 1 + window_length
                ][::-1]
                new_after[k] = text[start_offsets[k] : pivot][::-1]
            yield pa.record_batch(
                {
                    "key": block["key"].take(rows),
                    "first": new_first.astype(np.int32),
                    "windows": counts.astype(np.int32),
                    "before": pa.array(new_before, pa.binary()),
                    "after": pa.array(new_after, pa.binary()),
                }
            )


def _compute_prefix_classes(strings: list[bytes], max_length: int) -> np.ndarray:
    """Return class ids indexed by string and prefix length; strings sharing a prefix of that length have the same id."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    lengths = np.array([len(strings[i]) for i in order])
    padded = (
        np.array([strings[i] for i in order], f"S{max_length + 1}")
        .view(np.uint8)
        .reshape(len(order), -1)
    )
    differs = padded[1:] != padded[:-1]
    differs[:, -1] = True
    lcp_lengths = np.minimum(
        differs.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    classes = np.zeros(padded.shape, np.int32)
    classes[order[1:]] = np.cumsum(
        lcp_lengths[:, None] < np.arange(max_length + 1), axis=0, dtype=np.int32
    )
    return classes


def _remove_spans(batches: Batches) -> Batches:
    for chunk in split_batches(batches, "text"):
        texts = chunk["text"].to_pylist()
        removed_spans = []
        kept_bytes = []
        for text, spans in zip(texts, chunk["spans"].to_pylist()):
            merged: list[tuple[int, int]] = []
            for start, end in sorted(spans or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
                else:
                    merged.append((start, end))
            boundaries = [
                0,
                *(boundary for span in merged for boundary in span),
                len(text),
            ]
            kept_bytes.append(
                b"".join(
                    text[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                )
            )
            removed_spans.append(merged)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(removed_spans, pa.list_(SPAN_TYPE)),
                "kept_bytes": pa.array(kept_bytes, pa.binary()),
            }
        )
