"""From raw documents to the token ids of a training mix.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input schema. See each operator's module for how it handles nulls, ties and duplicate rows.

    spark-submit corpus_pipeline.py DATA_FOLDER TARGET_FOLDER
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazledger.llm.documents import shuffles_freed
from hazledger.llm.exact_copies import drop_exact_duplicates
from hazledger.llm.host_quality import drop_low_quality
from hazledger.llm.minhash import MinHashConfig
from hazledger.llm.mixing import mix_documents
from hazledger.llm.near_copies import drop_near_duplicates
from hazledger.llm.pretokens import get_tokenizer_path
from hazledger.llm.queries import MIXTURE, PIECE_MODEL, read_table
from hazledger.llm.unigram import encode_documents, load_model
from hazledger.session import build_session
from hazledger.sources.scratch import IterationCheckpointer


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and all documents from sources that mostly fail the quality rules."""
    return drop_low_quality(docs, host="source")


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% similarity threshold on five-word shingles."""
    return drop_near_duplicates(docs, MinHashConfig(threshold=0.8, shingle_words=5))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their id."""
    return mix_documents(docs, MIXTURE)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids and check that they decode back to the original text."""
    return encode_documents(docs, load_model(get_tokenizer_path(PIECE_MODEL)))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is checkpointed to Parquet for the next stage, and its upstream intermediate data is deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer("corpus")
    with shuffles_freed(spark):
        for _, stage in STAGES:
            docs = checkpointer.compute(partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("target", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data).write.parquet(
        arguments.target
    )
