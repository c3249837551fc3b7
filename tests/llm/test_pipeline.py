"""Test the pipeline from raw documents to token IDs, stage by stage and end to end."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from hazledger.llm.pretokens import get_tokenizer_path
from hazledger.llm.queries import PIECE_MODEL
from hazledger.llm.unigram import load_model
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = {n: (n, generate_text(n, 50), "abc"[n % 3]) for n in range(24)}
    short_row = (30, "too short", "a")
    repetitive_row = (31, "again and " * 40, "b")
    exact_duplicate = (32, generate_text(0, 50), "c")
    near_duplicate = (33, generate_text(1, 50) + " more", "c")
    docs_df, ids_by_stage = (
        documents(
            spark,
            [
                *clean_rows.values(),
                short_row,
                repetitive_row,
                exact_duplicate,
                near_duplicate,
            ],
        ),
        {},
    )
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        ids_by_stage[name] = sorted(row.doc_id for row in docs_df.collect())

    assert ids_by_stage["quality_rules"] == [*clean_rows, 32, 33]
    assert ids_by_stage["exact_dedup"] == [*clean_rows, 33]
    assert ids_by_stage["near_dedup"] == [*clean_rows]
    assert Counter(
        clean_rows[doc_id][2] for doc_id in ids_by_stage["source_mixing"]
    ) == {"a": 15, "b": 6, "c": 3}
    assert ids_by_stage["sentencepiece"] == ids_by_stage["source_mixing"]
    encoded_rows = docs_df.collect()
    decoded_texts = load_model(get_tokenizer_path(PIECE_MODEL)).decode(
        pa.array([row.token_ids for row in encoded_rows])
    )
    assert decoded_texts.to_pylist() == [
        clean_rows[row.doc_id][1] for row in encoded_rows
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_end_to_end(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    encoded_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(encoded_rows) == bool(rows) and all(
        row.round_trip for row in encoded_rows
    )
