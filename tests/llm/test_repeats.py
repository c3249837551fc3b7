"""Test substring deduplication against a brute-force sliding window count, and test suffix index maintenance."""

import hashlib
import random
import re
from collections import Counter

import pytest

from hazledger.llm import queries, repeats, suffix_index
from hazledger.llm.repeats import remove_indexed_repeats, index_and_remove_repeats
from hazledger.llm.suffix_index import (
    LEVEL_GROWTH_FACTOR,
    SuffixSampling,
    SuffixIndex,
    merge_levels,
    scan_level,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    physical_plan,
    generate_text,
    read_sample_rows,
)

SHORT_MATCH_SAMPLING = SuffixSampling(min_match=24, depth=8)


def deduplicate_brute_force(rows, window_size, name=bytes):
    """Yield each row's ID, size, removed spans and remaining bytes. `name` maps a window to its comparison key."""
    texts = [(row[1] or "").encode() for row in rows]
    windows = [
        [
            name(text[start : start + window_size])
            for start in range(len(text) - window_size + 1)
        ]
        for text in texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for row, text, doc_windows in zip(rows, texts, windows):
        removal_mask = bytearray(len(text))
        for start in (
            offset
            for offset, window in enumerate(doc_windows)
            if window_counts[window] > 1
        ):
            removal_mask[start : start + window_size] = b"\x01" * window_size
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        yield row[0], len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def test_edge_case_rows_and_minimum_length_matches(spark):
    min_length_passage = generate_text(1, 100)[:400]
    too_short_passage = generate_text(2, 100)[:399]
    rows = EDGE_CASE_ROWS + [
        (20, f"é{min_length_passage}è"),
        (21, f"©{min_length_passage}é and more"),
        (22, f"X{too_short_passage}Y"),
        (23, f"Z{too_short_passage}W"),
        (
            24,
            f"{generate_text(3, 90)} | {generate_text(4, 20)} | {generate_text(3, 90)}",
        ),
        (25, "ab" * 200 + "a"),
        (26, "cd" * 201),
        (27, generate_text(5, 200)[:300]),
        (28, generate_text(5, 200)[300:600]),
        (29, generate_text(5, 200)[:600]),
        (30, generate_text("long", 60_000)[2**17 - 200 : 2**17 + 500]),
    ]
    actual_rows = index_and_remove_repeats(documents(spark, rows), batches=2).collect()
    assert_rows_equal(
        [row[:4] for row in actual_rows], deduplicate_brute_force(rows, 400)
    )
    assert [row.text for row in actual_rows if row.doc_id == 24] == [
        f" | {generate_text(4, 20)} | "
    ]


def test_removes_passages_repeated_across_many_small_blocks(uncoalesced, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 300)
    monkeypatch.setattr(suffix_index, "WINDOWS_AT_ONCE", 50)
    rng = random.Random(1)
    passages = [
        generate_text(n, 12)[:length]
        for n, length in enumerate((12, 17, 20, 23, 24, 40))
    ] + ["\x00" * 13, "ab" * 9]

    def make_random_text():
        return "".join(
            "".join(rng.choices("xyz", k=rng.randint(0, 12))) + rng.choice(passages)
            for _ in range(3)
        )

    rows = [(n, make_random_text()) for n in range(400)]
    assert_rows_equal(
        index_and_remove_repeats(
            documents(uncoalesced, rows), SHORT_MATCH_SAMPLING, batches=2
        ).drop("text"),
        deduplicate_brute_force(rows, 24),
    )


def test_levels_merge_geometrically_and_index_can_be_reopened(spark, tmp_path):
    rows = [(n, generate_text(n, 300)) for n in range(40)] + [
        (40 + n, generate_text(10 * n, 300)[100:200]) for n in range(4)
    ]
    index = SuffixIndex(spark, str(tmp_path), SHORT_MATCH_SAMPLING, buckets=3)
    level_counts = []
    for start in (0, 10, 20):
        index.add(documents(spark, rows[start : start + 10]))
        level_counts.append(len(index.levels))
    assert (
        level_counts == [1, 1, 2]
        and index.levels[0][1] > LEVEL_GROWTH_FACTOR * index.levels[1][1]
    )

    older_df, newer_df = (index.level(name) for name, _ in index.levels)
    for plan in map(
        physical_plan,
        (scan_level(older_df, newer_df), merge_levels(older_df, newer_df)),
    ):
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert len(older_df.inputFiles()) == 3
    suffixes = [
        row.suffix for row in spark.read.parquet(older_df.inputFiles()[0]).collect()
    ]
    assert suffixes == sorted(set(suffixes))

    reopened_index = SuffixIndex(spark, str(tmp_path), SHORT_MATCH_SAMPLING)
    reopened_index.add(documents(spark, rows[30:]))
    assert len(reopened_index.levels) == 1 and sorted(reopened_index.retired) == sorted(
        name for name, _ in index.levels
    )
    assert len(list(tmp_path.glob("level-*"))) == 3
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("suffix_level")
    ]
    assert_rows_equal(
        remove_indexed_repeats(documents(spark, rows), reopened_index).drop("text"),
        deduplicate_brute_force(rows, 24),
    )
    with pytest.raises(ValueError, match="was built with"):
        SuffixIndex(spark, str(tmp_path))


def test_periodic_text_adds_few_suffixes():
    assert len(SuffixSampling().places(b"spam " * 50_000)) < 10


def test_empty_table(spark):
    assert index_and_remove_repeats(documents(spark, []), batches=2).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in deduplicate_brute_force(
            read_sample_rows(sample_dir), 400, name=hash
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, sample_dir), expected)
