"""Helpers for building small test corpora. All texts here are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÉTÉ Été ÉTÉ 😀 x y \x1cz \0",
    "a\n\na\n \n \na\r\na",
]

_SYLLABLES = "ka lo mi ren tus va den or pi sul".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with English stop words."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = (
            rng.choice(["the", "of", "and", "to", "in", "is"])
            if rng.random() < 0.35
            else pseudo_word
        )
        words.append(word.capitalize() if i % 10 == 0 else word + "." * (i % 10 == 9))
    return " ".join(words)


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame via Arrow, so that reading it requires no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def documents(spark: SparkSession, texts) -> DataFrame:
    return create_df(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns(dict.fromkeys(column_names.split(), F.lit("clash")))


def load(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected_component_roots(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
