"""The schema registry table and the schema versions registered for a subject."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillstream import names
from tillstream.functions.avro_schema import AvroType, parse_record_schema, spark_type
from tillstream.sinks.files import VersionedTable
from tillstream.sources.tables import read_table, get_table_folder

logger = logging.getLogger(__name__)

# Fetch all versions if there are at most this many, which avoids scanning the frames for the schema ids in use.
PREFETCHED_VERSIONS = 200


@dataclass(frozen=True)
class SchemaRegistry:
    """The schema version table, read from ``data_dir`` until a deployment writes to ``deployed``.

    Every call rereads the table, so a running job picks up new versions.
    """

    data_dir: str
    deployed: VersionedTable

    def read(self) -> DataFrame:
        source_args = self.deployed.folder.spark, self.data_dir, "schema_registry"
        if self.deployed.version() or not get_table_folder(*source_args).exists():
            return self.deployed.read()
        return read_table(*source_args)

    def copy_to(self, table: VersionedTable) -> SchemaRegistry:
        """Copy all versions to ``table``, and return a registry that deploys to it."""
        table.replace(self.read())
        return SchemaRegistry(self.data_dir, table)

    def latest(self, name: str = names.SALE_SUBJECT) -> SchemaVersion:
        """Return the subject's latest version, which writers use. Raises ``LookupError`` if there is none."""
        latest_row = _get_subject_versions(self.read(), name).first()
        if latest_row is None:
            raise LookupError(f"no schema is registered for subject {name!r}")
        return SchemaVersion(*latest_row)

    def subject(
        self, schema_ids_df: DataFrame, name: str = names.SALE_SUBJECT
    ) -> Subject:
        """Load the subject with its latest version and at least those whose ``schema_id`` is in ``schema_ids_df``."""
        registry_df = self.read()
        rows = _get_subject_versions(registry_df, name).take(PREFETCHED_VERSIONS + 1)
        if len(rows) > PREFETCHED_VERSIONS:
            referenced_df = registry_df.join(
                schema_ids_df.distinct(), "schema_id", "left_semi"
            )
            rows = dict.fromkeys(
                [rows[0], *_get_subject_versions(referenced_df, name).collect()]
            )
        return Subject(name, tuple(SchemaVersion(*row) for row in rows), registry_df)


@dataclass(frozen=True)
class SchemaVersion:
    schema_id: int
    version_no: int
    schema_text: str

    @cached_property
    def schema(self) -> AvroType:
        return parse_record_schema(self.schema_text)


@dataclass(frozen=True)
class Subject:
    """Versions of one subject, newest first, and the registry snapshot they were read from."""

    name: str
    versions: tuple[SchemaVersion, ...]
    table: DataFrame

    @cached_property
    def writers(self) -> dict[int, AvroType]:
        """Writer schemas by id. Deployments are not validated, so invalid schemas are skipped to keep readers running."""
        valid_schemas = {}
        for version in self.versions:
            try:
                valid_schemas[version.schema_id] = version.schema
            except ValueError as error:
                logger.warning(
                    "frames of %s version %d will be set aside: %s",
                    self.name,
                    version.version_no,
                    error,
                )
        return valid_schemas

    def shape(self, base_schema: StructType, fill_defaults: bool = True) -> StructType:
        """Merge all versions, using each field's latest definition, and add any missing ``base_schema`` fields."""
        fields: dict[str, StructField] = {}
        for schema in [*map(spark_type, self.writers.values()), base_schema]:
            for field in schema:
                fields.setdefault(
                    field.name,
                    field if fill_defaults else StructField(field.name, field.dataType),
                )
        return StructType(list(fields.values()))


def _get_subject_versions(registry_df: DataFrame, subject: str) -> DataFrame:
    versions_df = registry_df.filter(F.col("subject") == subject).select(
        "schema_id", "version_no", "schema_text"
    )
    return versions_df.orderBy(F.desc("version_no"), F.desc("schema_id"))
