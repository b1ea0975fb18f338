"""Reading raw sources with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.session import path_exists
from perkline.sources.schemas import SCHEMAS, SOURCE_NAMES, USED


class SourceError(ValueError):
    """A source is missing or lacks a column that some report reads."""


def source_path(location: str, name: str) -> str:
    return location.rstrip("/") + f"/{name}.parquet"


def read_source(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Scan the raw table ``name`` stored as Parquet under ``location``.

    The file's own schema is checked first (a footer read, no data): a missing
    source or a missing used column raises ``SourceError``.  The data is then
    read with the declared schema, so types are enforced and carried columns
    that are absent come back as NULL.  Filters and projections applied later
    are pushed into this scan by Catalyst.
    """
    if name not in SCHEMAS:
        raise SourceError(f"unknown source {name!r}")
    path = source_path(location, name)
    if not path_exists(spark, path):
        raise SourceError(f"source {name!r} not found at {path}")
    try:
        found = set(spark.read.parquet(path).columns)
    except Exception as exc:
        raise SourceError(f"source {name!r} cannot be read at {path}: {exc}") from exc
    missing = [c for c in USED[name] if c not in found]
    if missing:
        raise SourceError(f"source {name!r} lacks used columns {missing}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def register_sources(spark: SparkSession, location: str, schema: str) -> None:
    """Give the raw tables below ``location`` names in a catalog schema; their files stay where they are."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    for name in SOURCE_NAMES:
        table, path = f"`{schema}`.`{name}`", source_path(location, name)
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, path=path, source="parquet", schema=SCHEMAS[name])


def read_source_table(spark: SparkSession, name: str, schema: str) -> DataFrame:
    """The raw table ``schema.name`` of the catalog, with the types that its source declares.

    Fails like ``read_source``; carried columns that are absent come back as NULL.
    """
    if name not in SCHEMAS:
        raise SourceError(f"unknown source {name!r}")
    if not spark.catalog.tableExists(f"`{schema}`.`{name}`"):
        raise SourceError(f"source table {schema}.{name} not found")
    table = spark.table(f"`{schema}`.`{name}`")
    missing = [c for c in USED[name] if c not in table.columns]
    if missing:
        raise SourceError(f"source table {schema}.{name} lacks used columns {missing}")
    return table.select(*[(F.col(f.name) if f.name in table.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in SCHEMAS[name]])
