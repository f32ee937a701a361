"""Total orders and per-group top-k.

Sorts in the jobs always end in a unique column, so that tied scores give the
same rows under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_DECIMALS = 9


def rounded(col: str | Column, decimals: int = SCORE_DECIMALS) -> Column:
    """Round a floating score before it is compared, so that sums taken in a
    different order cannot flip a tie at a top-k cut."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, decimals)


def top_k_per_group(df: DataFrame, group_cols, order_cols, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order_cols`` and number them 1..n.

    A literal ``k`` lets Spark insert a group limit before the shuffle, so a
    large group is cut down on the map side.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(window))
            .where(F.col(rank_col) <= F.lit(k)))


def global_top_n(df: DataFrame, order_cols, n: int, rank_col: str) -> DataFrame:
    """First ``n`` rows of the whole table, numbered 1..n. Only ``n`` rows reach
    the single numbering task."""
    head = df.orderBy(*order_cols).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))


def running_sums(df: DataFrame, group_cols, order_cols, sums: dict[str, str], store) -> DataFrame:
    """Add the sums of columns over all rows of a group up to each row; ``sums`` maps columns to new names.

    Rows are dealt into ranges of the order, and each range starts from what the ones before it
    hold, so no task numbers a whole group. ``store`` writes a table and returns it as
    stored, which keeps every row in its range. The order must be complete.
    """
    dealt = store(df.repartitionByRange(*group_cols, *order_cols).withColumn("_range", F.spark_partition_id()))
    keys = [*group_cols, "_range"]
    totals = dealt.groupBy(*keys).agg(*[F.sum(c).alias(f"_{c}") for c in sums])
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*keys, *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in sums])
    upto = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dealt.join(before, keys).select(
        *df.columns, *[(F.col(f"_{c}") + F.sum(c).over(upto)).alias(name) for c, name in sums.items()])
