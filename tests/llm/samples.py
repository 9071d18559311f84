"""Small test corpora. All text is synthetic."""

from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realmlake.llm.corpus import SCHEMAS

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key_id key_text words spans score verdict document text_id class_id size pool block start end value found first "
    "fingerprint layout turns rank shard features odd.name"
).split()


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def make_documents_df(spark, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to test for name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string")
    )


def read_table_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(folder: str, sql: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.sql(
                f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
            )
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
