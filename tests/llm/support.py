"""Synthetic texts and shared helpers for the corpus tests."""

import re
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scorebook.plain_sql import plain_sql
from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
_SYLLABLES = ["ta", "mo", "ri", "ken", "su", "la", "dor", "vi", "ne", "pa", "é", "stu"]
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(5, len(VOCABULARY) + 5)]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    " One\u00a0two\u2028Ü\x1cthree\0 😀 ",
    "a\n\na\na \n \n",
    "#$ <|> * & %%",
]


def prose(seed: int, words: int = 120) -> str:
    """Generate synthetic text with Zipf-distributed word frequencies, as in natural language."""
    return " ".join(Random(seed).choices(VOCABULARY, _ZIPF_WEIGHTS, k=words))


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def make_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_df(spark, list(enumerate(texts)), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("mine") for name in (*names, "odd.name")})


def run_reference_sql(query_name: str, documents: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", documents.toArrow())
        return connection.sql(plain_sql(query_name)).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
