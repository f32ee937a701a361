"""Shuffling large (user, item) tables by user, and whether their rows stand in another table."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def run_lists(batch: pa.RecordBatch, key: str) -> pa.RecordBatch:
    """One row for each run of equal values of ``key``, with a list for each other column."""
    names = [c for c in batch.schema.names if c != key]
    runs = pc.run_end_encode(batch[key])
    ends = pa.concat_arrays([pa.array([0], pa.int32()), runs.run_ends])
    return pa.RecordBatch.from_arrays([runs.values, *[pa.ListArray.from_arrays(ends, batch[c]) for c in names]], [key, *names])


def as_lists(rows: DataFrame) -> DataFrame:
    """``rows`` with a list for each column but ``user_id``: neighbouring rows of one user become one row.

    Nothing is shuffled, so a user can have several rows. Lists take less room in a shuffle than
    the rows they come from. ``as_rows`` undoes it.
    """
    names = [c for c in rows.columns if c != "user_id"]
    schema = T.StructType([T.StructField("user_id", rows.schema["user_id"].dataType),
                           *[T.StructField(c, T.ArrayType(rows.schema[c].dataType)) for c in names]])

    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                yield run_lists(batch, "user_id")

    return rows.select("user_id", *names).mapInArrow(pack, schema)


def as_rows(lists: DataFrame, names: list[str]) -> DataFrame:
    """One row for each entry of the lists ``names``, which are equally long; other columns are repeated."""
    others = [c for c in lists.columns if c not in names]
    return lists.select(*others, F.inline(F.arrays_zip(*names)))


def dealt_by_user(rows: DataFrame) -> DataFrame:
    """``rows`` shuffled by user as lists. Later joins and groups by user do not shuffle them again."""
    names = [c for c in rows.columns if c != "user_id"]
    return as_rows(as_lists(rows).repartition("user_id"), names).select(*rows.columns)


def marked(rows: DataFrame, pairs: DataFrame, name: str, how: str = "left") -> DataFrame:
    """``rows`` with ``name``: 1 if ``pairs`` hold their (user_id, item_id), else 0.

    The pairs of a user are joined as one list, by the user alone. So rows that are dealt by user
    are not shuffled again, neither here nor by later steps for each user. With ``how="inner"`` users without pairs are dropped.
    """
    lists = pairs.groupBy("user_id").agg(F.collect_set("item_id").alias("_items"))
    found = F.coalesce(F.array_contains("_items", F.col("item_id")), F.lit(False)).cast("int")
    return rows.join(lists, "user_id", how).select(*[rows[c] for c in rows.columns], found.alias(name))
