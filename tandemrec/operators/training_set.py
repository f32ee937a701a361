"""Ranking sets: merged candidates labelled with later positives, with features.

Negative sampling keeps every positive and exactly ``min(n_neg, ratio*n_pos)``
negatives: those with the smallest MD5 digest of ``'seed:user_id:item_id'``.
The digest order is a fixed hash order, so the draw does not depend on
partitioning. The exact bottom-N is found without a global sort: negatives are
counted per 4-hex-digit digest prefix (at most 65,536 small counts reach the
driver), every prefix below the cut prefix is kept whole, and the cut prefix is
refined by its next digits until few enough rows are left to number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tandemrec.functions.pairs import dealt_by_user, marked

POPULARITY_SOURCE = "popularity_v1"
ITEMKNN_SOURCE = "itemknn_cosine_v1"
SOURCE_FLAGS = {POPULARITY_SOURCE: "came_from_popularity", ITEMKNN_SOURCE: "came_from_itemknn"}
MERGED_COLUMNS = ["user_id", "item_id", "max_retrieval_score", "min_rank",
                  "retrieval_model_count", "came_from_popularity", "came_from_itemknn"]
PREFIX_DIGITS = 4
#: Rows that one task numbers at most, unless their digests are equal.
NUMBERED_ROWS = 100_000


def merge_candidates(candidate_tables: dict[str, DataFrame],
                     source_flags: dict[str, str] | None = None) -> DataFrame:
    """One row per (user, item) over named candidate tables: the largest raw score,
    the smallest rank, the number of sources holding the pair and one 0/1 flag
    per known source name. Flags follow the table's name, not its rows. The rows are dealt by
    user once, and later joins by user keep them there."""
    flags = SOURCE_FLAGS if source_flags is None else source_flags
    parts = [df.select("user_id", "item_id", "retrieval_score", "rank",
                       F.lit(number).alias("_source"))
             for number, df in enumerate(candidate_tables.values()) if df is not None]
    if not parts:
        raise ValueError("no candidate tables to merge")
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    held = {name: F.max(F.when(F.col("_source") == number, 1).otherwise(0))
            for number, name in enumerate(candidate_tables) if candidate_tables[name] is not None}
    flag_aggs = [held.get(src, F.lit(0)).cast("int").alias(col) for src, col in flags.items()]
    merged = dealt_by_user(union).groupBy("user_id", "item_id").agg(
        F.max("retrieval_score").cast("double").alias("max_retrieval_score"),
        F.min("rank").cast("int").alias("min_rank"),
        sum(held.values(), F.lit(0)).cast("int").alias("retrieval_model_count"),
        *flag_aggs)
    for col in ("came_from_popularity", "came_from_itemknn"):
        if col not in merged.columns:
            merged = merged.withColumn(col, F.lit(0))
    return merged.select(*MERGED_COLUMNS)


def future_positives(interactions: DataFrame, positive_label: int = 1,
                     label_col: str = "label") -> DataFrame:
    """Distinct positive (user, item) pairs of a later part."""
    return (interactions.where(F.col(label_col) == F.lit(positive_label))
            .select("user_id", "item_id").distinct())


def label_candidates(candidates: DataFrame, positives: DataFrame,
                     target_col: str = "target") -> DataFrame:
    """Target 1 when the pair is a later positive, else 0. Positives that were never
    retrieved are not added."""
    return marked(candidates, positives, target_col)


def join_features(labelled: DataFrame, user_features: DataFrame | None,
                  item_features: DataFrame | None) -> DataFrame:
    """Left-join user features on user_id and item features on item_id; misses stay
    null. ``None`` skips a table."""
    out = labelled
    if user_features is not None:
        out = out.join(user_features, "user_id", "left")
    if item_features is not None:
        out = out.join(item_features, "item_id", "left")
    return out.select(*labelled.columns, *[c for c in out.columns if c not in labelled.columns])


def sampling_key(seed: int) -> F.Column:
    """Hex MD5 of ``'seed:user_id:item_id'``; the same text in Spark and in SQL engines."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("user_id").cast("string"),
                             F.col("item_id").cast("string")))


def _cut(counts: list[tuple[str, int]], wanted: int) -> tuple[str, int, int]:
    """The prefix that holds row number ``wanted``, the rows before it and the rows in it."""
    before = 0
    for prefix, n in counts:
        if before + n >= wanted:
            return prefix, before, n
        before += n
    raise ValueError(f"fewer than {wanted} rows")


def sample_negatives(ranking: DataFrame, target_col: str = "target",
                     negative_to_positive_ratio: int = 5, random_seed: int = 42,
                     keep_all_positives: bool = True, no_positive_negatives: int = 100
                     ) -> DataFrame:
    """Keep the positives (unless ``keep_all_positives`` is False, which drops them)
    and exactly ``min(n_neg, ratio * n_pos)`` negatives with the smallest sampling
    key; with no positives, ``min(100, n_neg)`` negatives."""
    keyed = ranking.withColumn("_key", sampling_key(random_seed)).withColumn(
        "_prefix", F.substring("_key", 1, PREFIX_DIGITS))
    hist = (keyed.groupBy(F.col(target_col).alias("_t"), "_prefix")
            .agg(F.count(F.lit(1)).alias("_n")).collect())
    n_pos = sum(r["_n"] for r in hist if r["_t"] == 1)
    neg_counts = sorted((r["_prefix"], r["_n"]) for r in hist if r["_t"] != 1)
    n_neg = sum(n for _, n in neg_counts)
    wanted = min(n_neg, negative_to_positive_ratio * n_pos) if n_pos > 0 else \
        min(no_positive_negatives, n_neg)
    positives = keyed.where(F.col(target_col) == 1)
    negatives = keyed.where(F.col(target_col) != 1)
    if wanted >= n_neg:
        kept_neg = negatives
    elif wanted == 0:
        kept_neg = negatives.where(F.lit(False))
    else:
        cut_prefix, before, size = _cut(neg_counts, wanted)
        while size > NUMBERED_ROWS and len(cut_prefix) < 32:
            longer = F.substring("_key", 1, len(cut_prefix) + PREFIX_DIGITS)
            inside = (negatives.where(F.col("_key").startswith(cut_prefix))
                      .groupBy(longer.alias("_p")).count().collect())
            cut_prefix, skipped, size = _cut(sorted((r["_p"], r["count"]) for r in inside), wanted - before)
            before += skipped
        whole = negatives.where(F.substring("_key", 1, len(cut_prefix)) < F.lit(cut_prefix))
        w = Window.partitionBy("_prefix").orderBy("_key")
        partial = (negatives.where(F.col("_key").startswith(cut_prefix))
                   .withColumn("_r", F.row_number().over(w))
                   .where(F.col("_r") <= F.lit(wanted - before)).drop("_r"))
        kept_neg = whole.unionByName(partial)
    kept = kept_neg if not keep_all_positives else positives.unionByName(kept_neg)
    return kept.drop("_key", "_prefix")


def ranking_dataset(labelled: DataFrame, user_features: DataFrame | None, item_features: DataFrame | None,
                    negative_to_positive_ratio: int = 5, random_seed: int = 42,
                    apply_negative_sampling: bool = True) -> DataFrame:
    """Optionally sample the negatives of labelled candidates, then join features. Sampling
    runs before the joins; with unique feature keys the rows are the same as sampling after
    them. Sampling reads the labelled rows several times, so they should be stored."""
    if apply_negative_sampling:
        labelled = sample_negatives(labelled, negative_to_positive_ratio=negative_to_positive_ratio,
                                    random_seed=random_seed)
    return join_features(labelled, user_features, item_features)


def ranking_summary(sets: dict[str, DataFrame], small_threshold: int = 1000,
                    train_name: str = "train", target_col: str = "target") -> DataFrame:
    """Rows, columns, positives and positive ratio of each ranking set; flags a
    training set under ``small_threshold`` rows."""
    out = None
    for name, df in sets.items():
        row = df.agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(F.col(target_col) == 1).alias("positives"))
        row = row.select(
            F.lit(name).alias("set_name"), F.col("rows").cast("long"),
            F.lit(len(df.columns)).cast("int").alias("columns"),
            F.col("positives").cast("long"),
            F.coalesce(F.try_divide(F.col("positives").cast("double"), F.col("rows").cast("double")),
                       F.lit(0.0)).alias("positive_ratio"),
            ((F.lit(name == train_name)) & (F.col("rows") < F.lit(small_threshold))).alias("small"))
        out = row if out is None else out.unionByName(row)
    return out
