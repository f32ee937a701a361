"""Intermediate tables of the text operators, written where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tandemrec.session import work_dir


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet into the session's shared checkpoint folder and read it back.

    The copy ends the lineage, so a lost executor costs a reread and not a
    recomputation of everything before it.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
