"""Check a job's result against its reference SQL or, if it has none, its pure-Python reference implementation."""

from collections.abc import Callable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.support.brute_force import REFERENCE_IMPLEMENTATIONS
from tests.support.compare import assert_same_rows
from tillstream.sources.tables import TABLE_SCHEMAS
from tillstream.sql import get_job_sql


def has_reference_result(job: Callable) -> bool:
    return job.__name__ in REFERENCE_IMPLEMENTATIONS or get_job_sql(job) is not None


def assert_matches_reference(
    job: Callable, actual_df: DataFrame, data_dir: str
) -> None:
    if job.__name__ == "sales_end_to_end":
        # A message may serialize its total as any decimal that round-trips to the same 32-bit float.
        actual_df = actual_df.withColumn(
            "total_revenue", actual_df["total_revenue"].cast("float")
        )
    if job.__name__ in REFERENCE_IMPLEMENTATIONS:
        assert_same_rows(
            actual_df.drop("alert"), REFERENCE_IMPLEMENTATIONS[job.__name__](data_dir)
        )
        return
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        expected = connection.sql(get_job_sql(job))
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())
