"""Reading named tables from a folder of Parquet files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tandemrec.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    unknown = [n for n in names if n not in SCHEMAS]
    if unknown:
        raise KeyError(f"unknown tables: {unknown}")
    return {name: read_table(spark, data_dir, name) for name in names}


def read_as_stored(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    """Read tables with only those declared columns that their files really have, so that
    a missing column can be noticed."""
    tables = {}
    for name in names:
        found = spark.read.parquet(table_path(data_dir, name)).columns
        table = read_table(spark, data_dir, name)
        tables[name] = table.select(*[c for c in table.columns if c in found])
    return tables
