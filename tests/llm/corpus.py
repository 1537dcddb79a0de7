"""Small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "row",
        "key",
        "value",
        "digest",
        "keep_id",
        "group_size",
        "place",
        "fingerprint",
    ),
    *("size", "shard", "score", "host", "path", "payload", "content", "owner", "a.b c"),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  two",
    "ONE two\tthree\nÉté été",
    "no\xa0break\x85next\x1fline\u2028end",
    "nul\0byte </S> </s> <|endoftext|>",
    "日本語のテキスト 😀😀 e\u0301",
    "12345 !!!",
    "again " * 300,
)


def create_df(
    spark: SparkSession, schema: pa.Schema, rows, partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing fields with nulls."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(partitions)


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    return create_df(spark, DOCUMENT_SCHEMA, rows, partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ra ti po"
) -> str:
    """Generate random words from Zipf-weighted ``syllables``, listed most frequent first."""
    rng = random.Random(seed)
    parts = syllables.split()
    weights = [1 / rank for rank in range(1, len(parts) + 1)]
    lengths = (rng.randint(1, 4) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices(parts, weights, k=length)) for length in lengths
    )


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "labels"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()
