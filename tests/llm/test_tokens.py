"""Compare token counts and token files with the output of the `tokenizers` library on unsplit texts."""

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from hazledger.llm import queries
from hazledger.llm.pretokens import (
    LETTERS,
    PUNCTUATION,
    PreTokenizer,
    get_tokenizer_path,
)
from hazledger.llm.token_counts import count_tokens, build_pretoken_table
from hazledger.llm.token_files import OrcLayout, read_shards, read_tokens, write_tokens
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    physical_plan,
    generate_text,
    read_sample_rows,
)

WORDS = get_tokenizer_path("word_bpe_49k.json")
BYTES = get_tokenizer_path("byte_bpe_50k.json")


def encode_with_library(texts, path=WORDS):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_pretokenization_preserves_token_ids(path):
    rng = random.Random(1)
    fragments = [
        *LETTERS,
        *PUNCTUATION,
        *"0'-<>İΣ日😀́\x00\x1c\x85\xa0 　",
        *"   \n\t\r" * 8,
        "'s",
        "'LL",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(5000)]
    texts += [f"a{chr(code)}b {chr(code)} {chr(code)}." for code in range(0x3100)]
    tokenizer = PreTokenizer(Path(path).read_text(encoding="utf-8"))
    assert tokenizer.encode(pa.array(texts)).to_pylist() == encode_with_library(
        texts, path
    )


@pytest.mark.parametrize(
    ("path", "max_common"), [(WORDS, 0), (WORDS, 300), (BYTES, 10**6)]
)
def test_token_counts_are_independent_of_broadcast_size(spark, path, max_common):
    ids = encode_with_library([row[1] for row in EDGE_CASE_ROWS], path)
    expected = [
        (row[0], len((row[1] or "").encode()), len(tokens))
        for row, tokens in zip(EDGE_CASE_ROWS, ids)
    ]
    assert_rows_equal(
        count_tokens(documents(spark, EDGE_CASE_ROWS), path, max_common), expected
    )


def test_pretoken_table_has_one_row_per_distinct_pretoken(spark):
    pretokens_df = build_pretoken_table(
        documents(spark, [(1, "The cat, the CAT."), (2, "the end.")]), WORDS
    )
    assert_rows_equal(
        pretokens_df,
        [("the", 3, 1), ("cat", 2, 1), (",", 1, 1), (".", 2, 1), ("end", 1, 1)],
    )


def test_edge_case_rows_round_trip_in_order_regardless_of_partitioning(
    spark, uncoalesced, tmp_path
):
    write_tokens(
        documents(uncoalesced, EDGE_CASE_ROWS), f"{tmp_path}/many", WORDS, end_id=1
    )
    write_tokens(
        documents(spark, EDGE_CASE_ROWS[::-1]).coalesce(1),
        f"{tmp_path}/one",
        WORDS,
        end_id=1,
    )
    token_rows = read_tokens(spark, f"{tmp_path}/many").orderBy("start").collect()
    expected = [
        (row[0], [*ids, 1])
        for row, ids in zip(
            EDGE_CASE_ROWS, encode_with_library(row[1] for row in EDGE_CASE_ROWS)
        )
    ]
    assert_rows_equal([(row.doc_id, row.ids) for row in token_rows], expected)
    assert [row.doc_id for row in token_rows] == [
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0]),
        None,
        None,
    ]
    assert [row.start for row in token_rows] == list(
        accumulate((len(row.ids) for row in token_rows[:-1]), initial=0)
    )
    assert read_shards(spark, f"{tmp_path}/many").count() > 1
    assert_rows_equal(read_tokens(spark, f"{tmp_path}/one"), token_rows)
    orc_rows = [
        row
        for file in sorted(tmp_path.glob("many/tokens/part-*"))
        for row in orc.read_table(file).to_pylist()
    ]
    assert [row["ids"] for row in orc_rows] == [row.ids for row in token_rows]


def test_orc_reads_split_by_stripe_and_lookups_use_row_index_and_bloom_filter(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    layout = OrcLayout(
        stripe_bytes=2**16, rows_per_index_entry=1000, bloom_false_positives=0.0001
    )
    write_tokens(
        documents(
            session, [(2 * n, generate_text(n % 500, 30)) for n in range(12_000)]
        ),
        str(tmp_path),
        WORDS,
        1,
        layout,
    )
    (file,) = map(orc.ORCFile, tmp_path.glob("tokens/part-*"))
    assert file.nstripes > 2 and (file.row_index_stride, file.file_version) == (
        1000,
        "0.12",
    )

    def count_scanned_rows(doc_id):
        df = session.read.orc(f"{tmp_path}/tokens").where(f"doc_id IN ({doc_id})")
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .metrics()
            .apply("numOutputRows")
            .value()
        )

    assert 0 < count_scanned_rows(9000) <= 1000
    assert count_scanned_rows(9001) == 0
    lookup_df = read_tokens(session, str(tmp_path), [9000, 9001])
    assert "In(doc_id" in physical_plan(lookup_df)
    assert_rows_equal(
        lookup_df.select("doc_id", "ids"),
        [(9000, [*encode_with_library([generate_text(0, 30)])[0], 1])],
    )

    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    partition_counts = (
        read_tokens(session, str(tmp_path))
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        len(partition_counts) > 2
        and sum(row["count"] for row in partition_counts) == 12_000
    )


def test_empty_table(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), WORDS, end_id=1)
    assert (
        read_tokens(spark, str(tmp_path)).collect()
        == count_tokens(documents(spark, []), WORDS).collect()
        == []
    )


def test_queries_match_tokenizers_library(spark, sample_dir):
    doc_ids, texts, _ = zip(*sorted(read_sample_rows(sample_dir)))
    ids = encode_with_library(texts)
    counts = [
        (doc_id, len(text.encode()), len(tokens), len(tokens) > 2048)
        for doc_id, text, tokens in zip(doc_ids, texts, ids)
    ]
    assert_rows_equal(queries.token_counts(spark, sample_dir), counts)
    lengths = [len(tokens) + 1 for tokens in ids]
    checksums = [zlib.crc32(np.array([*tokens, 1], "<u4")) for tokens in ids]
    assert_rows_equal(
        queries.stored_tokens(spark, sample_dir),
        zip(doc_ids, accumulate(lengths, initial=0), lengths, checksums),
    )
