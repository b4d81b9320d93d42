"""Diff consecutive schema versions and report backward and forward compatibility."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.avro_resolution import ROOT_PATH, SchemaChange, diff_schemas
from tillstream.functions.avro_types import parse_schema
from tillstream.plans.deployment import deploy
from tillstream.session import small_python_batches
from tillstream.sources.tables import read_table
from tillstream.workspace import Workspace

_CHANGES_SCHEMA = (
    "array<struct<path: string, change: string, old_type: string, new_type: string, "
    "breaks_new_readers: boolean, breaks_old_readers: boolean>>"
)


def schema_compatibility_audit(
    spark: SparkSession,
    data_dir: str,
    work: Workspace | None = None,
    table: str = "schema_deployments",
) -> DataFrame:
    """Dry-run the pending deployments on a copy of the registry, and list each version's changed fields.

    ``breaks_new_readers`` means that a reader on this version cannot read data written with the previous one,
    and ``breaks_old_readers`` the reverse. The real registry is not modified.
    """
    work = Workspace.of_job(spark, "schema_compatibility_audit", work)
    registry = work.registry(data_dir)
    with work.scratch() as scratch, small_python_batches(spark):
        registry_copy = registry.copy_to(
            scratch.table("trial_registry", registry.deployed.schema)
        )
        deploy(read_table(spark, data_dir, table, spread=True), registry_copy, scratch)
        return work.save("schema_changes", diff_versions(registry_copy.read()))


def diff_versions(versions: DataFrame) -> DataFrame:
    """Diff each version against the previous one. If either schema is invalid, the pair yields a single row."""
    next_version = (F.col("version_no") + 1).alias("version_no")
    previous = versions.select(
        "subject", next_version, F.col("schema_text").alias("old")
    )
    changes = F.udf(_diff_schemas, _CHANGES_SCHEMA, useArrow=True)("old", "schema_text")
    return versions.join(previous, ["subject", "version_no"]).select(
        "subject", "version_no", F.inline(changes)
    )


def _diff_schemas(old, new):
    try:
        return list(diff_schemas(parse_schema(old), parse_schema(new)))
    except ValueError:
        return [SchemaChange(ROOT_PATH, "invalid", None, None, True, True)]
