"""Tests that reports expressible in SQL match the DuckDB reference queries stored alongside their code."""

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support.compare import assert_same_rows
from tillstream.llm.queries import embedding_groups, quality_verdicts
from tillstream.sql import get_job_sql

# These texts and vectors are synthetic.
_TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 90).upper(),
    generate_text(0, 90) * 2,
    generate_text(0, 90).replace(" ", "# "),
]
_VECTORS = [
    None,
    [],
    [0, 0],
    [1, None],
    [1, math.nan],
    [math.inf, 1],
    [1, 0],
    [1, 0.3],
    [1, 0.65],
    [1, 0],
    [1, 0],
]
_EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": -index, "text": text} for index, text in enumerate(_TEXTS, 1)
    ],
    "embeddings": [
        {
            "vec_id": -index,
            "embedding": vector,
            "label": 0 if index < len(_VECTORS) else None,
        }
        for index, vector in enumerate(_VECTORS, 1)
    ],
}


@pytest.mark.parametrize(
    "report, table", [(quality_verdicts, "documents"), (embedding_groups, "embeddings")]
)
def test_report_matches_duckdb_on_recorded_and_edge_case_rows(
    spark, corpus_dir, tmp_path, report, table
):
    arrow_table = pq.read_table(f"{corpus_dir}/{table}.parquet")
    arrow_table = pa.concat_tables(
        [arrow_table, pa.Table.from_pylist(_EDGE_CASE_ROWS[table], arrow_table.schema)]
    )
    pq.write_table(arrow_table, tmp_path / f"{table}.parquet", row_group_size=250)
    with duckdb.connect() as connection:
        expected = connection.register(table, arrow_table).sql(get_job_sql(report))
        result_df = report(spark, str(tmp_path))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
