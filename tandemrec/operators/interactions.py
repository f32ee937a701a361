"""Labelling and the global time split of rating interactions.

The split is by row position in one global order, so the cut can fall inside a
run of equal timestamps. Numbering every row with an unpartitioned window would
run on one task; instead rows are put in order-preserving timestamp buckets,
counted per bucket, and only the (at most two) buckets that hold a cut are
numbered exactly. Those rows are first collapsed into distinct rows with a
multiplicity, range-partitioned on the full order and frozen with a checkpoint,
so identical copies and crowded timestamps never land on one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tandemrec.functions.frames import literal_frame
from tandemrec.session import work_dir

POSITIVE_THRESHOLD = 4.0
SPLIT_NAMES = ("train", "valid", "test")
LONG_MIN = -(2 ** 63)
# Identical rows are re-expanded in chunks of this many copies.
COPY_CHUNK = 100_000


def clean_ratings(ratings: DataFrame, rating_col: str = "rating") -> DataFrame:
    """Treat a NaN rating as missing, as a null."""
    r = F.col(rating_col)
    return ratings.withColumn(rating_col, F.when(~F.isnan(r), r))


def implicit_labels(df: DataFrame, rating_col: str = "rating", label_col: str = "label",
                    positive_threshold: float = POSITIVE_THRESHOLD) -> DataFrame:
    """Label 1 when the rating is at least the threshold, else 0 (null and NaN give 0)."""
    if rating_col not in df.columns:
        raise ValueError(f"missing rating column: {rating_col}")
    if label_col in df.columns:
        raise ValueError(f"label column already exists: {label_col}")
    r = F.col(rating_col)
    return df.withColumn(label_col, F.when(~F.isnan(r) & (r >= F.lit(positive_threshold)), 1)
                         .otherwise(0).cast("int"))


def canonical_ids(df: DataFrame, user_col: str = "userId", item_col: str = "movieId") -> DataFrame:
    """Copy the source id columns to ``user_id`` and ``item_id``, keeping the originals."""
    return df.withColumns({"user_id": F.col(user_col), "item_id": F.col(item_col)})


def labelled_interactions(ratings: DataFrame, positive_threshold: float = POSITIVE_THRESHOLD
                          ) -> DataFrame:
    """Raw ratings to ``userId, movieId, rating, timestamp, label, user_id, item_id``."""
    df = clean_ratings(ratings.select("userId", "movieId", "rating", "timestamp"))
    return canonical_ids(implicit_labels(df, positive_threshold=positive_threshold))


@dataclass
class Split:
    """The parts of a time split. ``full`` holds every row with a ``split`` column;
    ``train``, ``valid`` and ``test`` are the parts without it."""

    full: DataFrame
    train: DataFrame
    valid: DataFrame
    test: DataFrame
    rows: int
    cuts: tuple[int, int]

    def part(self, name: str) -> DataFrame:
        return {"train": self.train, "valid": self.valid, "test": self.test}[name]

    @classmethod
    def from_stored(cls, full: DataFrame, split_col: str = "split") -> "Split":
        """Parts of a split stored as one table partitioned by ``split_col``."""
        parts = {n: full.where(F.col(split_col) == n).drop(split_col) for n in SPLIT_NAMES}
        return cls(full=full, train=parts["train"], valid=parts["valid"], test=parts["test"],
                   rows=-1, cuts=(-1, -1))


def split_sizes(n: int, train_size: float, valid_size: float, test_size: float
                ) -> tuple[int, int, int]:
    """Row counts of the parts, cut in binary floating point."""
    total = train_size + valid_size + test_size
    if not math.isclose(total, 1.0, rel_tol=1e-5):
        raise ValueError(f"split sizes must sum to 1, got {total}")
    if n < 3:
        raise ValueError(f"need at least 3 rows to split, got {n}")
    n_train = int(n * train_size)
    n_valid = int(n * valid_size)
    n_test = n - n_train - n_valid
    if min(n_train, n_valid, n_test) <= 0:
        raise ValueError(f"empty split part: train={n_train} valid={n_valid} test={n_test}")
    return n_train, n_valid, n_test


def temporal_split(df: DataFrame, timestamp_col: str = "timestamp",
                   tie_cols=("user_id", "item_id", "rating"),
                   train_size: float = 0.8, valid_size: float = 0.1, test_size: float = 0.1,
                   rows_per_bucket: int = 200_000, max_buckets: int = 10_000,
                   split_col: str = "split") -> Split:
    """Cut the rows, in the order ``timestamp, *tie_cols, other columns`` (nulls first),
    into the first ``int(n*train)`` rows, the next ``int(n*valid)`` and the rest.

    Raises when the sizes do not sum to 1, when there are fewer than 3 rows or
    when a part would be empty. Rows equal in every column are interchangeable.
    ``max_buckets`` bounds what the driver counts; a bucket that holds a cut is
    numbered on one task for each ``rows_per_bucket`` rows, however large it is.
    """
    spark = df.sparkSession
    cols = df.columns
    others = [c for c in cols if c != timestamp_col and c not in tie_cols]
    order_cols = [timestamp_col, *tie_cols, *others]
    ts = F.coalesce(F.col(timestamp_col).cast("long"), F.lit(LONG_MIN))

    n = df.count()
    n_train, n_valid, _ = split_sizes(n, train_size, valid_size, test_size)
    cut1, cut2 = n_train, n_train + n_valid

    n_buckets = max(1, min(max_buckets, n // max(1, rows_per_bucket)))
    bounds: list[int] = []
    if n_buckets > 1:
        fracs = [i / n_buckets for i in range(1, n_buckets)]
        row = df.agg(F.percentile_approx(ts, fracs, max(10_000, 10 * n_buckets))
                     .alias("q")).first()
        bounds = sorted(set(int(v) for v in (row["q"] or [])))
    # bucket j holds bounds[j-1] <= ts < bounds[j]
    los = [None] + bounds
    his = bounds + [None]
    if bounds:
        bucketizer = Bucketizer(splits=[-math.inf] + [float(b) for b in bounds] + [math.inf],
                                inputCol="_tsd", outputCol="_b")
        counted = (bucketizer.transform(df.select(ts.cast("double").alias("_tsd")))
                   .groupBy("_b").count().collect())
        counts = {int(r["_b"]): int(r["count"]) for r in counted}
    else:
        counts = {0: n}
    offsets, running = [], 0
    for j in range(len(los)):
        offsets.append(running)
        running += counts.get(j, 0)

    def in_bucket(j):
        cond = F.lit(True)
        if los[j] is not None:
            cond = cond & (ts >= F.lit(los[j]))
        if his[j] is not None:
            cond = cond & (ts < F.lit(his[j]))
        return cond

    cut_buckets = sorted({j for j in range(len(los)) for c in (cut1, cut2)
                          if offsets[j] < c < offsets[j] + counts.get(j, 0)})
    # Whole buckets: one part each, decided by timestamp bounds alone.
    t_valid = t_test = None
    for j in range(len(los)):
        cnt = counts.get(j, 0)
        if cnt == 0 or j in cut_buckets:
            continue
        lo = los[j] if los[j] is not None else LONG_MIN
        if offsets[j] >= cut1 and t_valid is None:
            t_valid = lo
        if offsets[j] >= cut2 and t_test is None:
            t_test = lo
    in_cut = F.lit(False)
    for j in cut_buckets:
        in_cut = in_cut | in_bucket(j)
    whole = df.where(~in_cut)
    train_cond = ts < F.lit(t_valid) if t_valid is not None else F.lit(True)
    test_cond = ts >= F.lit(t_test) if t_test is not None else F.lit(False)
    whole_split = (F.when(train_cond, F.lit("train")).when(test_cond, F.lit("test"))
                   .otherwise(F.lit("valid")))

    exact = _number_cut_rows(spark, df, cut_buckets, in_bucket, offsets, counts, order_cols,
                             cols, cut1, cut2, rows_per_bucket, split_col)
    full = whole.withColumn(split_col, whole_split).unionByName(exact)

    def part(name):
        if name == "train":
            w = whole.where(train_cond)
        elif name == "test":
            w = whole.where(test_cond)
        else:
            w = whole.where(~train_cond & ~test_cond)
        return w.unionByName(exact.where(F.col(split_col) == name).drop(split_col))

    return Split(full=full, train=part("train"), valid=part("valid"), test=part("test"),
                 rows=n, cuts=(cut1, cut2))


def _number_cut_rows(spark, df, cut_buckets, in_bucket, offsets, counts, order_cols, cols,
                     cut1, cut2, rows_per_bucket, split_col) -> DataFrame:
    """Exact positions of the rows in the buckets that hold a cut, and their parts."""
    if not cut_buckets:
        return df.where(F.lit(False)).withColumn(split_col, F.lit(None).cast("string"))
    bucket_id = F.lit(None).cast("int")
    for j in reversed(cut_buckets):
        bucket_id = F.when(in_bucket(j), F.lit(j)).otherwise(bucket_id)
    cut_rows = df.withColumn("_bucket", bucket_id).where(F.col("_bucket").isNotNull())
    collapsed = cut_rows.groupBy("_bucket", *cols).agg(F.count(F.lit(1)).alias("_n"))
    total = sum(counts.get(j, 0) for j in cut_buckets)
    partitions = max(1, math.ceil(total / max(1, rows_per_bucket)))
    sort_keys = [F.col("_bucket")] + [F.col(c).asc_nulls_first() for c in order_cols]
    work_dir(spark)
    frozen = collapsed.repartitionByRange(partitions, *sort_keys).checkpoint(eager=True)
    frozen = frozen.withColumn("_pid", F.spark_partition_id())
    per_part = (frozen.groupBy("_pid", "_bucket")
                .agg(F.sum("_n").alias("rows")).collect())
    starts, seen = [], {}
    for r in sorted(per_part, key=lambda r: (r["_bucket"], r["_pid"])):
        b = int(r["_bucket"])
        base = offsets[b] + seen.get(b, 0)
        starts.append((int(r["_pid"]), b, base))
        seen[b] = seen.get(b, 0) + int(r["rows"])
    start_df = literal_frame(spark, starts, "_pid int, _bucket int, _base long")
    within = Window.partitionBy("_pid", "_bucket").orderBy(
        *[F.col(c).asc_nulls_first() for c in order_cols]).rowsBetween(
        Window.unboundedPreceding, -1)
    placed = (frozen.join(F.broadcast(start_df), ["_pid", "_bucket"])
              .withColumn("_start", F.col("_base") + F.coalesce(F.sum("_n").over(within),
                                                                F.lit(0))))
    start, copies = F.col("_start"), F.col("_n")
    n_train = F.least(F.greatest(F.lit(cut1) - start, F.lit(0)), copies)
    n_upto_valid = F.least(F.greatest(F.lit(cut2) - start, F.lit(0)), copies)
    parts = F.array(
        F.struct(F.lit("train").alias("s"), n_train.alias("c")),
        F.struct(F.lit("valid").alias("s"), (n_upto_valid - n_train).alias("c")),
        F.struct(F.lit("test").alias("s"), (copies - n_upto_valid).alias("c")))
    exploded = (placed.select(*cols, F.explode(parts).alias("_p"))
                .where(F.col("_p.c") > 0)
                .select(*cols, F.col("_p.s").alias(split_col), F.col("_p.c").alias("_c")))
    chunked = exploded.select(
        *cols, split_col, "_c",
        F.explode(F.sequence(F.lit(0).cast("long"),
                             F.floor((F.col("_c") - 1) / F.lit(COPY_CHUNK)).cast("long")))
        .alias("_k")).repartition(partitions)
    chunk_rows = F.least(F.lit(COPY_CHUNK).cast("long"), F.col("_c") - F.col("_k") * COPY_CHUNK)
    return (chunked.select(*cols, split_col,
                           F.explode(F.sequence(F.lit(1).cast("long"), chunk_rows)).alias("_i"))
            .select(*cols, split_col))


def split_summary(full: DataFrame, split_col: str = "split", label_col: str = "label",
                  timestamp_col: str = "timestamp") -> DataFrame:
    """Rows, positive ratio and time bounds per part and over all rows ('all')."""
    agg = (full.rollup(split_col)
           .agg(F.count(F.lit(1)).alias("rows"),
                F.avg(F.col(label_col).cast("double")).alias("positive_ratio"),
                F.min(timestamp_col).alias("min_timestamp"),
                F.max(timestamp_col).alias("max_timestamp"),
                F.grouping(split_col).alias("_g")))
    return agg.select(F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col(split_col))
                      .alias("split"), "rows", "positive_ratio",
                      F.col("min_timestamp").cast("long").alias("min_timestamp"),
                      F.col("max_timestamp").cast("long").alias("max_timestamp"))
