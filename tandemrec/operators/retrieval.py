"""Candidate retrieval: a global popularity pool and item-to-item cosine neighbours.

Plan notes
- The pool has ``pool_size`` rows; Spark broadcasts it while it is small and
  joins it by shuffle beyond that. Per-user pool lists never materialise users x pool:
  each user only needs the first ``top_k + (pool items they have seen)`` pool
  positions, computed from a bounded array of seen pool positions.
- Similarity pairs come from a self equi-join on user over positive weights,
  keeping ``i < j`` and mirroring afterwards. Users with more than
  ``block_items`` positive items are split into blocks, so one heavy user's
  pairs spread over many tasks. Each task adds up its pairs and hands them on as
  lists for each item, which are shuffled once.
- Neighbour scoring sends the neighbour lists to groups of users, so the many
  (user, neighbour) pairs stay inside the tasks that add them up.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandemrec.functions.ordering import global_top_n, rounded, top_k_per_group
from tandemrec.functions.pairs import as_rows, run_lists
from tandemrec.operators.neighbour_scores import neighbour_scores

POPULARITY_MODEL = "popularity_v1"
ITEMKNN_MODEL = "itemknn_cosine_v1"
FALLBACK_MODEL = "fallback_popularity"

#: Pairs of items that one task forms.
PAIRS_PER_TASK = 1_000_000


def popularity_pool(item_features: DataFrame, item_col: str = "item_id",
                    score_col: str = "item_positive_ratio",
                    tie_breaker_col: str = "item_rating_count", pool_size: int = 500,
                    model_name: str = POPULARITY_MODEL) -> DataFrame:
    """Global top ``pool_size`` items by score, then tie-breaker (both descending,
    nulls last), then item id; ranks 1..n. No minimum support."""
    missing = [c for c in (item_col, score_col, tie_breaker_col) if c not in item_features.columns]
    if missing:
        raise ValueError(f"missing columns for popularity ranking: {missing}")
    order = [F.col(score_col).desc_nulls_last(), F.col(tie_breaker_col).desc_nulls_last(),
             F.col(item_col).asc_nulls_last()]
    top = global_top_n(item_features.select(item_col, score_col, tie_breaker_col), order,
                       pool_size, "popularity_rank")
    return top.select(F.col(item_col).alias("item_id"),
                      F.col(score_col).cast("double").alias("retrieval_score"),
                      F.col("popularity_rank").cast("int").alias("popularity_rank"),
                      F.lit(model_name).alias("retrieval_model"))


def user_item_history(train: DataFrame, user_col: str = "user_id", item_col: str = "item_id",
                      label_col: str = "label", positive_label: int = 1) -> DataFrame:
    """One row per (user, item) in train: its rows and its positive rows. It is the
    seen-item set and, where ``positive_rows > 0``, the cosine weight."""
    return (train.where(F.col(user_col).isNotNull() & F.col(item_col).isNotNull())
            .groupBy(F.col(user_col).alias("user_id"), F.col(item_col).alias("item_id"))
            .agg(F.count(F.lit(1)).alias("train_rows"),
                 F.count(F.when(F.col(label_col) == F.lit(positive_label), 1))
                 .alias("positive_rows")))


def seen_items(history: DataFrame) -> DataFrame:
    """Distinct (user, item) pairs the user has any train row for, whatever the label."""
    return history.select("user_id", "item_id")


def user_item_weights(history: DataFrame) -> DataFrame:
    """Cosine weights: positive rows per (user, item); repeated rows add up."""
    return (history.where(F.col("positive_rows") > 0)
            .select("user_id", "item_id", F.col("positive_rows").alias("weight")))


def _seen_pool_positions(seen: DataFrame, pool: DataFrame) -> DataFrame:
    """Per user, the sorted pool positions of the pool items they have seen.
    The array is bounded by the pool size."""
    ranks = pool.select("item_id", F.col("popularity_rank").alias("_p"))
    return (seen.join(ranks, "item_id")
            .groupBy("user_id").agg(F.array_sort(F.collect_set("_p")).alias("_seen")))


def _pool_lists(rows: DataFrame, pool: DataFrame, top_k, keys=("user_id",)) -> DataFrame:
    """Expand each row to the pool positions that survive its seen filter, ranked 1..n.

    The first ``top_k`` unseen positions lie among the first ``top_k + |seen|``.
    ``top_k`` is an int or a per-row column (for per-request list lengths).
    """
    k = F.lit(top_k) if isinstance(top_k, int) else top_k
    seen = F.coalesce(F.col("_seen"), F.array().cast("array<int>"))
    unseen = F.array_except(F.sequence(F.lit(1), F.size(seen) + k), seen)
    kept = (rows.select(*keys, F.posexplode(F.slice(unseen, F.lit(1), k)).alias("_at", "_p"))
            .withColumn("rank", F.col("_at") + 1))
    pool_b = pool.select(F.col("popularity_rank").alias("_p"), "item_id", "retrieval_score")
    return kept.join(pool_b, "_p").select(*keys, "item_id", "retrieval_score", "rank")


def pool_lists_for(rows: DataFrame, pool: DataFrame, seen: DataFrame, top_k,
                   keys=("user_id",)) -> DataFrame:
    """Pool lists for arbitrary keyed rows that carry a ``user_id`` (for example
    requests): the user's unseen pool items, first ``top_k`` (int or column)."""
    users = rows.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    positions = _seen_pool_positions(seen.join(users, "user_id", "left_semi"), pool)
    with_seen = rows.join(positions, "user_id", "left")
    return _pool_lists(with_seen, pool, top_k, keys=keys)


def popular_for_users(users: DataFrame, pool: DataFrame, seen: DataFrame, top_k: int = 50,
                      model_name: str = POPULARITY_MODEL) -> DataFrame:
    """For each user of ``users``: pool items they have not seen, in pool order, the
    first ``top_k``, re-ranked from 1. Unknown users get the head of the pool. The
    pool is cut before the filter, so a list can be short or empty."""
    u = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    with_seen = u.join(_seen_pool_positions(seen.join(u, "user_id", "left_semi"), pool),
                       "user_id", "left")
    return (_pool_lists(with_seen, pool, top_k)
            .withColumn("retrieval_model", F.lit(model_name)))


def popularity_candidates(history: DataFrame, pool: DataFrame, top_k: int = 50,
                          model_name: str = POPULARITY_MODEL, generated_at=None) -> DataFrame:
    """Popularity lists for every train user, stamped with one run time."""
    ranks = pool.select("item_id", F.col("popularity_rank").alias("_p"))
    with_seen = (history.select("user_id", "item_id").join(ranks, "item_id", "left")
                 .groupBy("user_id").agg(F.array_sort(F.collect_set("_p")).alias("_seen")))
    out = _pool_lists(with_seen, pool, top_k).withColumn("retrieval_model", F.lit(model_name))
    return with_run_time(out, generated_at)


def with_run_time(df: DataFrame, generated_at=None) -> DataFrame:
    ts = F.lit(generated_at).cast("timestamp") if generated_at is not None else \
        F.current_timestamp()
    return df.withColumn("generated_at", ts)


def pair_sums(pairs: DataFrame) -> DataFrame:
    """``(item_id, similar_item_id, dot)``: the sums of ``dot`` over equal pairs ``(i, j)``, in both directions.

    The result is dealt by ``item_id``. A task's pairs are added up first and shuffled as lists,
    which take a fraction of the room of single pairs.
    """
    def add_up(batches):
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= PAIRS_PER_TASK:
                yield from both_ways(held)
                held, rows = [], 0
        if rows:
            yield from both_ways(held)

    def both_ways(held):
        sums = pa.Table.from_batches(held).group_by(["i", "j"]).aggregate([("dot", "sum")])
        for item, other in (("i", "j"), ("j", "i")):
            lists = sums.select([item, other, "dot_sum"]).rename_columns(["item_id", "similar_item_id", "dot"])
            for batch in lists.sort_by([("item_id", "ascending"), ("similar_item_id", "ascending")]).combine_chunks().to_batches():
                yield run_lists(batch, "item_id")

    kind = pairs.schema["i"].dataType.simpleString()
    lists = pairs.select("i", "j", "dot").mapInArrow(add_up, f"item_id {kind}, similar_item_id array<{kind}>, dot array<double>")
    return (as_rows(lists.repartition("item_id"), ["similar_item_id", "dot"])
            .groupBy("item_id", "similar_item_id").agg(F.sum("dot").alias("dot")))


def item_similarity(weights: DataFrame, max_neighbors: int = 100, min_similarity: float = 0.0,
                    model_name: str = ITEMKNN_MODEL, block_items: int = 2000) -> DataFrame:
    """Cosine similarity ``sum_u w_ui w_uj / sqrt(sum_u w_ui^2 * sum_u w_uj^2)`` over
    items sharing a user; self pairs dropped; values strictly above
    ``min_similarity`` kept; top ``max_neighbors`` per item by rounded similarity
    desc, then neighbour id. The result need not be symmetric. Users are dealt into tasks
    by the number of pairs they bring, as a small table can bring many."""
    w = weights.select("user_id", "item_id", F.col("weight").cast("double").alias("w"))
    degree = w.groupBy("user_id").agg(F.count(F.lit(1)).alias("_d"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_d") / F.lit(block_items))).cast("int")
    tagged = (w.join(degree, "user_id")
              .withColumn("_s", blocks)
              .withColumn("_c", F.pmod(F.xxhash64("item_id"), F.col("_s")).cast("int")))
    # Each row is copied to every block pair (min(c, o), max(c, o)) that it belongs to.
    copies = tagged.select("user_id", "item_id", "w", "_c",
                           F.explode(F.sequence(F.lit(0), F.col("_s") - 1)).alias("_o"))
    keyed = copies.select("user_id", "item_id", "w", "_c",
                          F.least("_c", "_o").alias("_lo"), F.greatest("_c", "_o").alias("_hi"))
    pairs = degree.agg(F.sum(F.col("_d") * (F.col("_d") - 1) / 2)).first()[0] or 0
    keyed = keyed.repartition(max(1, math.ceil(pairs / PAIRS_PER_TASK)), "user_id", "_lo", "_hi")
    left = keyed.select("user_id", "_lo", "_hi", F.col("item_id").alias("i"),
                        F.col("w").alias("wi"), F.col("_c").alias("ci"))
    right = keyed.select("user_id", "_lo", "_hi", F.col("item_id").alias("j"),
                         F.col("w").alias("wj"), F.col("_c").alias("cj"))
    pairs = (left.join(right, ["user_id", "_lo", "_hi"])
             .where((F.col("i") < F.col("j")) &
                    ((F.col("_lo") == F.col("_hi")) | (F.col("ci") != F.col("cj")))))
    dots = pair_sums(pairs.withColumn("dot", F.col("wi") * F.col("wj")))
    norms = w.groupBy("item_id").agg(F.sum(F.col("w") * F.col("w")).alias("n2"))
    norms = norms.repartition("item_id", "n2")  # only after a shuffle of its final rows does Spark see that it can be broadcast
    ni = norms.select("item_id", F.col("n2").alias("ni"))
    nj = norms.select(F.col("item_id").alias("similar_item_id"), F.col("n2").alias("nj"))
    sims = (dots.join(ni, "item_id").join(nj, "similar_item_id")
            .withColumn("sim", F.col("dot") / F.sqrt(F.col("ni") * F.col("nj")))
            .where(F.col("sim") > F.lit(min_similarity)))
    top = top_k_per_group(sims.withColumn("similarity", rounded("sim")), ["item_id"],
                          [F.col("similarity").desc(), F.col("similar_item_id").asc()],
                          max_neighbors)
    return top.select("item_id", "similar_item_id", "similarity",
                      F.col("rank").cast("int").alias("rank"),
                      F.lit(model_name).alias("model_name"))


def itemknn_scores(history: DataFrame, similarity: DataFrame, top_k: int = 50,
                   aggregation: str = "sum", model_name: str = ITEMKNN_MODEL) -> DataFrame:
    """Score neighbours of each user's distinct positive items by the sum or max of
    the stored similarities, drop every item the user has seen, keep the top
    ``top_k`` by rounded score desc, then item id."""
    if aggregation not in ("sum", "max"):
        raise ValueError(f"aggregation must be 'sum' or 'max', got {aggregation!r}")
    top = neighbour_scores(history, similarity, top_k, aggregation)
    return top.select("user_id", "item_id", "retrieval_score", F.col("rank").cast("int"),
                      F.lit(model_name).alias("retrieval_model"))


def itemknn_candidates(history: DataFrame, similarity: DataFrame, pool: DataFrame,
                       top_k: int = 50, popularity_top_k: int = 50, aggregation: str = "sum",
                       model_name: str = ITEMKNN_MODEL, generated_at=None,
                       knn: DataFrame | None = None, store=lambda fallback: fallback) -> DataFrame:
    """Neighbour lists for every train user. A user left with none gets their own
    popularity list, score and rank unchanged, tagged ``fallback_popularity``;
    short lists are not topped up. ``knn`` may pass already stored neighbour
    lists (``itemknn_scores``), which this plan reads twice. ``store`` may write the
    fallback lists and return them as stored; then the result only reads what is stored."""
    if knn is None:
        knn = itemknn_scores(history, similarity, top_k=top_k, aggregation=aggregation,
                             model_name=model_name)
    users = history.select("user_id").distinct()
    cold = users.join(knn.where(F.col("rank") == 1).select("user_id"), "user_id", "left_anti")
    fallback = popular_for_users(cold, pool, history.select("user_id", "item_id"),
                                 top_k=popularity_top_k, model_name=FALLBACK_MODEL)
    out = knn.unionByName(store(fallback.select(*knn.columns)))
    return with_run_time(out, generated_at)


def candidate_summary(candidates: dict[str, DataFrame], approximate: bool = False,
                      rsd: float = 0.004) -> DataFrame:
    """Rows, users, items, mean list length and fallback users per candidate table."""
    out = None
    for name, cands in candidates.items():
        distinct = (lambda c: F.approx_count_distinct(c, rsd)) if approximate else F.count_distinct
        fb_user = F.when(F.col("retrieval_model") == F.lit(FALLBACK_MODEL), F.col("user_id"))
        row = cands.agg(F.count(F.lit(1)).alias("rows"), distinct("user_id").alias("users"),
                        distinct("item_id").alias("items"),
                        distinct(fb_user).alias("fallback_users"))
        row = row.select(F.lit(name).alias("model_name"), "rows", "users", "items",
                         F.coalesce(F.try_divide(F.col("rows").cast("double"),
                                                 F.col("users").cast("double")),
                                    F.lit(0.0)).alias("mean_candidates_per_user"),
                         F.col("fallback_users").cast("long"))
        out = row if out is None else out.unionByName(row)
    return out
