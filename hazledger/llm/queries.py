"""Queries that run the corpus operators with production settings, each over a full table in a data folder."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hazledger.llm.exact_copies import mark_exact_duplicates
from hazledger.llm.host_quality import evaluate_documents
from hazledger.llm.main_text import extract_pages
from hazledger.llm.minhash import MinHashConfig
from hazledger.llm.mixing import MixtureConfig, plan_mix
from hazledger.llm.near_copies import mark_near_duplicates
from hazledger.llm.pretokens import get_tokenizer_path
from hazledger.llm.repeats import index_and_remove_repeats
from hazledger.llm.suffix_index import SuffixSampling
from hazledger.llm.token_counts import count_tokens
from hazledger.llm.token_files import compute_checksums, read_tokens, write_tokens
from hazledger.llm.toxicity import score_documents, train_classifier
from hazledger.llm.unigram import encode_documents, load_model
from hazledger.sources.scratch import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS, END_ID = 2048, 1
TOXICITY_THRESHOLD = 0.7
MIXTURE = MixtureConfig(weights=(5, 2, 1), budget=1.0, max_copies=3)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_sql_definition(name: str) -> str:
    """Return the DuckDB SQL definition of the query `name`, covering the columns that can be expressed in SQL."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    return encode_documents(
        read_table(spark, folder, "documents"),
        load_model(get_tokenizer_path(PIECE_MODEL)),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the quality rules."""
    return evaluate_documents(read_table(spark, folder, "documents"), host="source")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_pages(read_table(spark, folder, "pages"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document is in repeated passages of at least 400 bytes, and a digest of the rest."""
    return index_and_remove_repeats(
        read_table(spark, folder, "documents"), SuffixSampling(min_match=400)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and whether it exceeds the model's context length."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), get_tokenizer_path(WORD_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose texts differ only in whitespace, and mark the one to keep in each group."""
    return mark_exact_duplicates(
        read_table(spark, folder, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that each document contributes to the training mix."""
    return plan_mix(read_table(spark, folder, "documents"), MIXTURE).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, linking texts that share at least 85% of their five-word shingles."""
    return mark_near_duplicates(
        read_table(spark, folder, "documents"),
        MinHashConfig(threshold=0.85, shingle_words=5),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the labels of the `held_out` third."""
    docs = read_table(spark, folder, "documents")
    model = train_classifier(
        docs, read_table(spark, folder, "labels").where(~_is_held_out())
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_documents(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids as ORC files, then read back each document's position in the token stream and its checksum."""
    output_path = create_scratch_folder(spark, "tokens")
    write_tokens(
        read_table(spark, folder, "documents"),
        output_path,
        get_tokenizer_path(WORD_TOKENIZER),
        END_ID,
    )
    return compute_checksums(read_tokens(spark, output_path))


def _is_held_out() -> Column:
    return expr("crc32(string(doc_id)) % 3 <=> 1")
