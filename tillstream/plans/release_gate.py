"""Register proposed schemas only if they are backward compatible with their subject's latest version.

Each decision depends on earlier ones, so a subject's proposals must be evaluated sequentially. Everything else runs
in parallel first, which filters out all proposals of invalid or already registered schemas. The sequential step streams
each subject's sorted rows in small batches, and keeps only the latest schema and the fingerprints it has registered.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.avro_resolution import diff_schemas
from tillstream.functions.avro_types import Type, parse_schema
from tillstream.operators.joins import salted_join, salt_count_by_frequency
from tillstream.plans.deployment import (
    SUBMISSION_ORDER,
    SCHEMA_KEY,
    add_versions,
    deduplicate_schemas,
    with_fingerprint,
)
from tillstream.session import small_python_batches
from tillstream.sources.registry import SchemaRegistry
from tillstream.sources.tables import read_table
from tillstream.workspace import Workspace

_DECISION_FIELDS = {
    "deployment_id": pa.int64(),
    "action": pa.string(),
    "version_no": pa.int32(),
    "reason": pa.string(),
}
_DECISIONS_PER_BATCH = 10_000


def schema_release_gate(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Reject schemas that are not backward compatible, and report the version and id of accepted ones."""
    work = Workspace.of_job(spark, "schema_release_gate", work)
    proposals = read_table(spark, data_dir, "schema_proposals", spread=True)
    return release(proposals, work.registry(data_dir), work).drop("reason")


def release(
    proposals: DataFrame, registry: SchemaRegistry, work: Workspace
) -> DataFrame:
    """Add compatible schemas to ``registry``, then save and return the ``release_report``.

    ``action`` is 'invalid', 'exists', 'refused' or 'registered'. Invalid and refused proposals get a ``reason`` and
    leave the registry unchanged, so a refused schema may be accepted later.
    """
    with work.scratch() as scratch, small_python_batches(work.spark):
        fingerprinted = scratch.save(
            "texts",
            with_fingerprint(
                proposals.unionByName(registry.read(), allowMissingColumns=True)
            ),
        )
        validated = deduplicate_schemas(fingerprinted).withColumn(
            "fault", F.udf(_get_schema_error, "string", useArrow=True)("schema_text")
        )
        distinct = scratch.save(
            "distinct", validated.drop(*SUBMISSION_ORDER, "schema_text")
        )
        salt_count = salt_count_by_frequency(distinct, SCHEMA_KEY, "copies")
        deployment_id = F.col("deployment_id")
        submitted = fingerprinted.filter(deployment_id.isNotNull()).select(
            *SCHEMA_KEY, *SUBMISSION_ORDER, "schema_text"
        )
        enriched = scratch.save(
            "screened",
            salted_join(submitted, distinct, SCHEMA_KEY, deployment_id, salt_count),
        )

        error = F.when(F.col("fingerprint").isNull(), "not one JSON object").otherwise(
            F.col("fault")
        )
        pending = enriched.filter(error.isNull() & F.col("version_no").isNull())
        decisions = _evaluate_proposals(pending, registry.read()).withColumnRenamed(
            "version_no", "new_version"
        )
        evaluated = scratch.save(
            "judged", enriched.join(decisions, "deployment_id", "left")
        )
        approved = evaluated.filter(F.col("action") == "registered").withColumn(
            "version_no", F.col("new_version")
        )
        added = add_versions(approved, registry, scratch).select(
            *SCHEMA_KEY, F.col("schema_id").alias("new_id")
        )

        action = F.when(error.isNotNull(), "invalid").otherwise(
            F.coalesce("action", F.lit("exists"))
        )
        is_accepted = action.isin("exists", "registered")
        report = salted_join(
            evaluated, added, SCHEMA_KEY, deployment_id, salt_count
        ).select(
            "deployment_id",
            "subject",
            action.alias("action"),
            F.when(is_accepted, F.coalesce("version_no", "new_version")).alias(
                "version_no"
            ),
            F.when(is_accepted, F.coalesce("schema_id", "new_id")).alias("schema_id"),
            F.coalesce(error, "reason").alias("reason"),
        )
        return work.save("release_report", report)


def _get_schema_error(text):
    """Return the parse error for ``text``, or None if it is a valid Avro schema."""
    try:
        parse_schema(text or "")
    except ValueError as error:
        return str(error)
    return None


def _evaluate_proposals(pending: DataFrame, versions: DataFrame) -> DataFrame:
    """Evaluate each subject's proposals in submission order.

    The subject's latest registered version has a null submission time, so it sorts before the proposals.
    """
    latest = versions.groupBy("subject").agg(
        F.max(F.struct("version_no", "schema_text")).alias("latest")
    )
    proposals = pending.select(*SCHEMA_KEY, *SUBMISSION_ORDER, "schema_text")
    combined_df = latest.select("subject", "latest.*").unionByName(
        proposals, allowMissingColumns=True
    )

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        subjects = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("subject"),
        )
        decisions = (
            decision for _, rows in subjects for decision in _evaluate_subject(rows)
        )
        while chunk := list(islice(decisions, _DECISIONS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*chunk))), pa.schema(_DECISION_FIELDS)
            )

    sorted_df = combined_df.repartition("subject").sortWithinPartitions(
        "subject", *SUBMISSION_ORDER
    )
    return sorted_df.mapInArrow(
        evaluate_partition,
        "deployment_id bigint, action string, version_no int, reason string",
    )


def _evaluate_subject(rows: Iterable[dict]) -> Iterator[tuple]:
    latest_schema = None
    version_no = 0
    registered = {}
    for row in rows:
        deployment_id = row["deployment_id"]
        fingerprint = row["fingerprint"]
        text = row["schema_text"]
        if deployment_id is None:
            latest_schema = None if _get_schema_error(text) else parse_schema(text)
            version_no = row["version_no"]
        elif fingerprint in registered:
            yield deployment_id, "exists", registered[fingerprint], None
        elif reason := _describe_breaking_changes(
            latest_schema, schema := parse_schema(text)
        ):
            yield deployment_id, "refused", None, f"cannot read version {version_no}: {reason}"
        else:
            latest_schema, version_no = schema, version_no + 1
            registered[fingerprint] = version_no
            yield deployment_id, "registered", version_no, None


def _describe_breaking_changes(
    writer_schema: list[Type] | None, reader_schema: list[Type]
) -> str:
    diffs = () if writer_schema is None else diff_schemas(writer_schema, reader_schema)
    return ", ".join(
        f"{diff.path} is {diff.change}" for diff in diffs if diff.breaks_new_readers
    )
