"""Tests for resuming an interrupted multi-stage run."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.support import documents
from tests.support.compare import collect_sorted_rows
from tillstream.llm.stages import resume_stages


def _uppercase_stage(docs):
    return docs.withColumn("text", F.upper("text"))


def _repeat_text_stage(docs):
    return docs.withColumn("text", F.repeat("text", 2))


def _failing_stage(docs):
    return docs.withColumn("text", F.raise_error(F.lit("stopped")).cast("string"))


def test_skips_completed_stages_unless_input_or_stages_change(spark, tmp_path):
    input_path = str(tmp_path / "documents")

    def run_stages(**stages):
        return collect_sorted_rows(
            resume_stages(
                spark.read.parquet(input_path),
                list(stages.items()),
                str(tmp_path / "work"),
            ),
            "text",
        )

    documents(spark, ["a", None]).write.parquet(input_path)
    with pytest.raises(PySparkException, match="stopped"):
        run_stages(upper=_uppercase_stage, doubled=_failing_stage)
    assert run_stages(upper=_failing_stage, doubled=_repeat_text_stage) == [
        (None,),
        ("AA",),
    ]
    assert run_stages(doubled=_repeat_text_stage) == [(None,), ("aa",)]

    documents(spark, ["b"]).write.mode("append").parquet(input_path)
    assert run_stages(upper=_uppercase_stage, doubled=_repeat_text_stage) == [
        (None,),
        ("AA",),
        ("BB",),
    ]


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents"))
    result_df = resume_stages(
        spark.read.parquet(str(tmp_path / "documents")),
        [("upper", _uppercase_stage)],
        str(tmp_path / "work"),
    )
    assert result_df.columns == ["doc_id", "text"] and result_df.isEmpty()
