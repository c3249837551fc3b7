"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "key row rank content digest kept size rate copies host node label count score n_words n_tokens start shard spans"
).split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate a deterministic text of random words that differs for each seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "a"),
    (4, "One", "b"),
    (
        5,
        "ÀÉ İ ΑΣ é 日本語 😀 \U00020000 ▁ a\xa0b　c \x00\x1f\x85 it's 3.14 <|endoftext|> <|ENDOFTEXT|> <s>",
        "é",
    ),
    (6, "  two  spaces \n\n and\tmore ", ""),
    (7, generate_text("long", 60_000), "b"),
    (8, "x" * 30_000, "b"),
    (9, generate_text("repeated row", 90), "a"),
    (9, generate_text("repeated row", 90), "a"),
    (9, generate_text("repeated id", 90), "a"),
    (None, generate_text("no id", 90), None),
    (None, None, None),
    (-(2**63), generate_text("least id", 30), "a"),
    (2**63 - 1, generate_text("least id", 30), "b"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) rows, adding columns that collide with internal column names."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    extra_columns = {name: lit("extra") for name in COLLIDING_COLUMN_NAMES} | {
        "dotted.name": create_map(lit("a"), lit(1))
    }
    return spark.createDataFrame(table).withColumns(extra_columns)


def read_sample_rows(
    data_dir: str, table: str = "documents", columns: Sequence[str] = SCHEMA.names
) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=columns
        ).to_pylist()
    ]


def run_duckdb_query(sql: str, rows: Iterable[Sequence]) -> list[tuple]:
    """Run `sql` in DuckDB with `rows` registered as the `documents` table."""
    with duckdb.connect() as connection:
        connection.register(
            "documents",
            pa.Table.from_pylist(
                [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
            ),
        )
        return connection.sql(sql).fetchall()


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
