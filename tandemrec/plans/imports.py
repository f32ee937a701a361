"""Jobs that take raw text files to the stored tables that all other jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandemrec.session import path_exists
from tandemrec.sources.files import load_csv_tables, read_tsv_table
from tandemrec.sources.tables import read_table, table_path


def import_ratings(spark: SparkSession, paths: dict[str, str], out_dir: str, names=None,
                   multi_line: bool = True) -> dict[str, DataFrame]:
    """Store the CSV files of ``ratings, movies, tags, links``, or of those in ``names``, as
    tables in ``out_dir``, and return them as stored.

    Unknown names, missing files, missing columns and text in place of numbers raise.
    """
    tables = load_csv_tables(spark, paths, names, multi_line)
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(table_path(out_dir, name))
    return {name: read_table(spark, out_dir, name) for name in tables}


def import_impressions(spark: SparkSession, paths: dict[str, str], out_dir: str,
                       multi_line: bool = True) -> DataFrame:
    """Store the TSV files of impression logs and news catalogs as tables in ``out_dir``.

    Returns the stored news of both catalogs with their ``split``. The train files
    must exist; the valid files may be absent.
    """
    names = ("behaviors_train", "news_train", "behaviors_valid", "news_valid")
    present = [name for name in names if name in paths and path_exists(spark, paths[name])]
    for name in names[:2]:
        if name not in present:
            raise FileNotFoundError(paths.get(name, name))
    for name in present:
        read_tsv_table(spark, paths[name], name, multi_line).write.mode("overwrite").parquet(table_path(out_dir, name))
    news = [read_table(spark, out_dir, name).select(F.lit(name.removeprefix("news_")).alias("split"), "*")
            for name in present if name.startswith("news_")]
    return news[0] if len(news) == 1 else news[0].unionByName(news[1])
