"""Register submitted schemas in the registry, skipping those that already exist under their subject."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillstream.functions import strict_json
from tillstream.functions.columns import once
from tillstream.operators.joins import salted_join, salt_count_by_frequency
from tillstream.operators.ordered import by_time, with_preceding_count
from tillstream.sources.registry import SchemaRegistry
from tillstream.sources.tables import read_table
from tillstream.workspace import Workspace

SCHEMA_KEY = ["subject", "fingerprint"]
SUBMISSION_ORDER = ["submitted_at", "deployment_id"]


def schema_deploy(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Merge the submitted schemas into the registry, and return the outcome of each deployment.

    The first run starts from the input registry and later runs from the merged table, so the merge is
    idempotent: a rerun finds every schema already registered and leaves the table unchanged.
    """
    work = Workspace.of_job(spark, "schema_deploy", work)
    deployments = read_table(spark, data_dir, "schema_deployments", spread=True)
    return deploy(deployments, work.registry(data_dir), work).drop("schema_id")


def deploy_text(
    subject: str, schema_text: str, registry: SchemaRegistry, work: Workspace
) -> Row:
    """Deploy a single schema from its text, and return its report row."""
    columns = {
        "submitted_at": F.current_timestamp(),
        "subject": F.lit(subject),
        "schema_text": F.lit(schema_text),
    }
    deployment = (
        work.spark.range(1, numPartitions=1).toDF("deployment_id").withColumns(columns)
    )
    return deploy(deployment, registry, work).first()


def deploy(
    deployments: DataFrame, registry: SchemaRegistry, work: Workspace
) -> DataFrame:
    """Add new versions to ``registry``, and return the version and schema ID for each deployment.

    The result is equivalent to applying the deployments sequentially in submission order. Only the first
    submission of a schema can change the registry, so all are processed in one batch. ``action`` is 'failed'
    if the text is not a JSON object, otherwise 'registered' or 'exists'. Compatibility is not checked.
    """
    with work.scratch() as scratch:
        combined = deployments.unionByName(registry.read(), allowMissingColumns=True)
        fingerprinted = scratch.save("texts", with_fingerprint(combined))
        distinct_schemas = scratch.save(
            "distinct_schemas", deduplicate_schemas(fingerprinted)
        )
        versions = _register_schemas(distinct_schemas, registry, scratch)
        submitted = fingerprinted.filter(F.col("deployment_id").isNotNull()).select(
            "deployment_id", *SCHEMA_KEY
        )
        salt_counts = salt_count_by_frequency(distinct_schemas, SCHEMA_KEY, "copies")
        outcomes = salted_join(
            submitted, versions, SCHEMA_KEY, F.col("deployment_id"), salt_counts
        )
        return work.save("deployment_report", _build_report(outcomes))


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add a ``fingerprint``: the SHA-256 of ``schema_text`` as canonical JSON, or null if it is not a JSON object."""
    json = F.col("_json")
    digest = F.unhex(F.sha2(strict_json.to_canonical_json(json), 256))
    fingerprint = F.when(strict_json.object_entries(json).isNotNull(), digest)
    parsed = df.withColumn("_json", once(strict_json.parse(F.col("schema_text"))))
    return parsed.select(*df.columns, fingerprint.alias("fingerprint"))


def deduplicate_schemas(fingerprinted: DataFrame) -> DataFrame:
    """Return one row per subject and schema: its first submission, lowest version and its ID, and highest version."""
    return (
        fingerprinted.groupBy(*SCHEMA_KEY)
        .agg(
            F.min(
                F.when(
                    F.col("deployment_id").isNotNull(),
                    F.struct(*SUBMISSION_ORDER, "schema_text"),
                )
            ).alias("first"),
            F.min("version_no").alias("version_no"),
            F.min_by("schema_id", "version_no").alias("schema_id"),
            F.max("version_no").alias("last_version"),
            F.count("*").alias("copies"),
        )
        .select(
            *SCHEMA_KEY, "first.*", "version_no", "schema_id", "last_version", "copies"
        )
    )


def add_versions(
    new_versions: DataFrame, registry: SchemaRegistry, scratch: Workspace
) -> DataFrame:
    """Assign the next consecutive schema IDs to new versions in submission order, then save and return them."""
    existing = registry.read()
    max_id = existing.agg(F.zeroifnull(F.max("schema_id"))).scalar()
    ranked = with_preceding_count(new_versions, "place", by_time([], *SUBMISSION_ORDER))
    added = scratch.save(
        "added", ranked.withColumn("schema_id", max_id + F.col("place") + 1)
    )
    if not registry.deployed.version() or not added.isEmpty():
        registry.deployed.replace(existing.unionByName(added.select(*existing.columns)))
    return added


def _register_schemas(
    distinct_schemas: DataFrame, registry: SchemaRegistry, scratch: Workspace
) -> DataFrame:
    """Register new schemas. Return every schema's version, with the deployment ID in ``added_by`` for new ones."""
    is_new = F.col("fingerprint").isNotNull() & F.col("version_no").isNull()
    max_version = F.zeroifnull(F.max("last_version"))
    subject_stats = distinct_schemas.groupBy("subject").agg(
        max_version.alias("had"),
        (max_version + F.count_if(is_new)).alias("latest_version"),
        F.count("*").alias("schemas"),
    )
    salt_counts = salt_count_by_frequency(subject_stats, ["subject"], "schemas")
    schemas = salted_join(
        distinct_schemas, subject_stats, ["subject"], F.col("fingerprint"), salt_counts
    )
    ranked = with_preceding_count(
        schemas.filter(is_new), "earlier", by_time(["subject"], *SUBMISSION_ORDER)
    )
    new_versions = ranked.withColumn(
        "version_no", (F.col("had") + F.col("earlier") + 1).cast("int")
    )
    added = add_versions(scratch.save("numbered", new_versions), registry, scratch)
    columns = [*SCHEMA_KEY, "version_no", "schema_id", "latest_version"]
    existing = schemas.filter(F.col("version_no").isNotNull()).select(*columns)
    return added.select(*columns, F.col("deployment_id").alias("added_by")).unionByName(
        existing, allowMissingColumns=True
    )


def _build_report(outcomes: DataFrame) -> DataFrame:
    action = (
        F.when(F.col("fingerprint").isNull(), "failed")
        .when(F.col("added_by") == F.col("deployment_id"), "registered")
        .otherwise("exists")
        .alias("action")
    )
    is_latest = F.coalesce(
        F.col("version_no") == F.col("latest_version"), F.lit(False)
    ).alias("is_latest")
    return outcomes.select(
        "deployment_id", "subject", action, "version_no", is_latest, "schema_id"
    )
