"""Helpers for building small document DataFrames. All texts are synthetic."""

import random
import re
from hashlib import sha256

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillshift.sources.scratch import materialize

# Names of the operators' internal columns, plus one name that needs quoting.
CLASHING_NAMES = (
    "id",
    "row",
    "row_key",
    "size",
    "salt",
    "digest",
    "winner",
    "copies",
    "repeat",
    "runs",
    "a.b",
)


def generate_text(seed: int, num_words: int, words_per_line: int = 20) -> str:
    """Generate sentences of random synthetic words, one sentence per line."""
    rng = random.Random(seed)
    syllables = ["an", "the", "ré", "ing", "ou", "st", "ble"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line]).capitalize() + "."
        for i in range(0, num_words, words_per_line)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (1, generate_text(1, 60), "web"),
    (2, generate_text(1, 60), "books"),
    (3, None, "web"),
    (4, "", None),
    (5, " \t\r\n\x0b", "web"),
    (6, generate_text(6, 40_000, 4000), "books"),
    (7, generate_text(7, 30), "web"),
    (7, generate_text(7, 30), "web"),
    (8, generate_text(8, 30), None),
    (8, generate_text(9, 30), "Émigré"),
    (None, generate_text(10, 30), "web"),
    (None, generate_text(1, 60), "web"),
    (-9, "One WORD 😀 ▁ \x00 ÀB", "Émigré"),
]


def create_parquet_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame backed by multiple Parquet files."""
    return materialize(spark.createDataFrame(rows, schema).coalesce(3))


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (doc_id, text, None, *(source or ["web"]), text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return create_parquet_df(
        spark,
        full_rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add passthrough columns with clashing names, which operators must not read or modify."""
    return df.withColumns({name: F.lit(f"own {name}") for name in CLASHING_NAMES})


def run_duckdb_query(query: str, data_dir: str, table: str) -> pa.Table:
    """Run a DuckDB query against one Parquet table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
        return pa.table(connection.sql(query))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def sha256_hex(text: str) -> str:
    """Return the SHA-256 hex digest of the UTF-8 encoded text."""
    return sha256(text.encode()).hexdigest()
