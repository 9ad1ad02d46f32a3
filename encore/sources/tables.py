"""Typed table access, table bundles and snapshot writes.

A table is one Parquet dataset per name under a root folder. Tables are immutable
snapshots: a job that changes a table writes a new snapshot folder and never
overwrites a path that its own plan reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.schemas import (
    OPERATIONAL_TABLES,
    SOURCE_SCHEMAS,
    WAREHOUSE_SCHEMAS,
    WAREHOUSE_TABLES,
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; unknown names are read as stored."""
    schema = SOURCE_SCHEMAS.get(name) or WAREHOUSE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with a table's declared schema.

    Built as a literal row under a false filter, which the optimizer turns into an
    empty local relation; joins against it (the previous state of a first load) are
    then removed from the plan instead of shuffling the other side.
    """
    schema = SOURCE_SCHEMAS.get(name) or WAREHOUSE_SCHEMAS[name]
    cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    return spark.range(1).select(*cols).where(F.lit(False))


@dataclass
class SourceTables:
    """The operational tables plus the two change feeds, as DataFrames."""

    genre: DataFrame
    artist: DataFrame
    song: DataFrame
    listener: DataFrame
    playlist: DataFrame
    playlist_song: DataFrame
    play_history: DataFrame
    listener_update: DataFrame | None = None
    catalog_change: DataFrame | None = None

    def replace(self, **changes: DataFrame) -> SourceTables:
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(changes)
        return SourceTables(**values)

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self) if getattr(self, f.name) is not None}


def read_sources(spark: SparkSession, root: str, with_feeds: bool = True) -> SourceTables:
    """Read every source table under ``root`` with its declared schema."""
    tables = {name: read_table(spark, root, name) for name in OPERATIONAL_TABLES}
    if with_feeds:
        tables["listener_update"] = read_table(spark, root, "listener_update")
        tables["catalog_change"] = read_table(spark, root, "catalog_change")
    return SourceTables(**tables)


@dataclass
class Warehouse:
    """The star schema: five dimensions, a calendar and two factless facts."""

    dim_genre: DataFrame
    dim_artist: DataFrame
    dim_listener: DataFrame
    dim_song: DataFrame
    dim_playlist: DataFrame
    dim_date: DataFrame
    fact_playlist_song: DataFrame
    fact_play_history: DataFrame
    extras: dict[str, DataFrame] = field(default_factory=dict)

    def replace(self, **changes: DataFrame) -> Warehouse:
        values = {name: getattr(self, name) for name in WAREHOUSE_TABLES}
        values.update(changes)
        return Warehouse(**values)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in WAREHOUSE_TABLES}


def write_tables(
    tables: Mapping[str, DataFrame],
    root: str,
    order: Iterable[str] | None = None,
    partition_by: Mapping[str, list[str]] | None = None,
) -> None:
    """Write each table as Parquet under ``root`` in the given order.

    ``root`` must be a new snapshot folder: writing over a table that a plan still
    reads would corrupt the result.
    """
    partition_by = partition_by or {}
    for name in order or tables.keys():
        writer = tables[name].write.mode("errorifexists")
        if name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(table_path(root, name))


def init_tables(spark: SparkSession, root: str, names: Iterable[str]) -> None:
    """Create empty tables with their declared schemas under a new folder ``root``.

    Starting over means a new root: existing snapshots are left alone, never dropped.
    """
    write_tables({name: empty_table(spark, name) for name in names}, root)


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """The target table with extra rows, matched by column name."""
    return target.unionByName(rows.select(*target.columns))


def count_rows(tables: Mapping[str, DataFrame], names: Iterable[str]) -> DataFrame:
    """One row per table with its row count, computed by Spark in one union."""
    parts = [
        tables[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
