"""Publishing results: temporary views and stored report tables.

A stored report lies below ``<warehouse>/<area>/<table>`` in ``VERSIONS`` folders that
take turns.  A new version replaces the oldest and becomes the current one in one
step, when Spark puts its ``_SUCCESS`` file there; until then, and if the write
fails, readers get the version before it.  A query that began on an older version
keeps its files through the next refresh.
Area names are trimmed, and a missing or blank area falls back to ``DEFAULT_AREA``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perkline.session import modified_at, path_exists

DEFAULT_AREA = "reports"
VERSIONS = 3


class MissingReport(FileNotFoundError):
    """A stored report that another report reads has not been written yet."""


def area_name(area: str | None) -> str:
    name = (area or "").strip()
    return name or DEFAULT_AREA


def mart_path(warehouse: str, area: str | None, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{area_name(area)}/{table.strip()}"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result under a name without storing it."""
    df.createOrReplaceTempView(name)
    return df


def _versions(spark: SparkSession, warehouse: str, area: str | None, table: str) -> list[tuple[int, str]]:
    """The folders of a report with the time of their last complete write (-1: none), the current one last."""
    path = mart_path(warehouse, area, table)
    return sorted((modified_at(spark, f"{path}/{turn}/_SUCCESS"), f"{path}/{turn}") for turn in range(VERSIONS))


def write_mart(df: DataFrame, warehouse: str, area: str | None, table: str) -> str:
    """Replace the stored report ``area.table`` whole with ``df``, in one step; never appends.

    Returns the folder of the new version.  After an interrupted write the old
    version is still there, and a rerun replaces whatever was left.
    """
    path = _versions(df.sparkSession, warehouse, area, table)[0][1]
    df.write.mode("overwrite").parquet(path)
    return path


def read_mart(spark: SparkSession, warehouse: str, area: str | None, table: str) -> DataFrame:
    """Read a stored report; ``MissingReport`` if it was never written."""
    written, path = _versions(spark, warehouse, area, table)[-1]
    if written < 0:
        raise MissingReport(f"stored report {area_name(area)}.{table} not found in {mart_path(warehouse, area, table)}")
    return spark.read.parquet(path)


def empty_older_versions(spark: SparkSession, warehouse: str, area: str | None, table: str) -> None:
    """Leave no rows of a stored report but the current ones.  Queries still reading an older version fail.

    An emptied version gets no ``_SUCCESS`` file, so it never becomes the current one.
    """
    *older, (_, current) = _versions(spark, warehouse, area, table)
    for _, path in older:
        if path_exists(spark, path):
            (spark.read.parquet(current).limit(0).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
             .mode("overwrite").parquet(path))


def publish_table(spark: SparkSession, area: str | None, table: str, path: str) -> str:
    """Let the catalog name ``area.table`` stand for the files at ``path``, and return the name.

    The name is a view.  Its definition is exchanged in one step, columns
    included, so a query sees either the rows before or the rows after.
    """
    name = f"`{area_name(area)}`.`{table.strip()}`"
    columns = ", ".join(f"`{c}`" for c in spark.read.parquet(path).columns)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{area_name(area)}`")
    verb = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{verb} VIEW {name} AS SELECT {columns} FROM parquet.`{path}`")
    return name
