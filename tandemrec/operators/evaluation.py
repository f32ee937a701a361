"""Offline ranking metrics as aggregates over all users at once.

Per user and k: hits among the first k positions, precision ``hits/k``, recall
``hits/n_rel``, average precision ``sum over hits of (hits so far)/pos`` over
``min(n_rel, k)``, and NDCG with binary gain over the ideal DCG of
``min(n_rel, k)`` hits. Positions come from the stored rank order (re-numbered,
so gaps in stored ranks do not matter); coverage uses the stored rank.
Everything is one window over each user's list (bounded by the list length)
and grouped aggregates; every per-k value is keyed by k, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tandemrec.functions.frames import literal_frame
from tandemrec.functions.pairs import dealt_by_user, marked

DEFAULT_K = (10, 50)


def ground_truth(interactions: DataFrame, positive_label: int = 1, label_col: str = "label"
                 ) -> DataFrame:
    """Distinct positive (user, item) pairs of a held-out part."""
    return (interactions.where(F.col(label_col) == F.lit(positive_label))
            .where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
            .select("user_id", "item_id").distinct())


def ground_truth_lists(relevant: DataFrame) -> DataFrame:
    """Per user: the relevant items ascending and their number."""
    return (relevant.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("relevant_count"),
                 F.array_sort(F.collect_list("item_id")).alias("relevant_items")))


def _k_table(spark, k_values) -> DataFrame:
    return literal_frame(spark, [(int(k),) for k in k_values], "k int")


def _ks(k_values):
    return F.array(*[F.lit(int(k)) for k in k_values])


def ideal_dcg(m) -> F.Column:
    """Sum for i = 1..m of 1/log2(i+1); 0 for m < 1."""
    return F.when(m >= 1, F.aggregate(F.sequence(F.lit(1), m), F.lit(0.0),
                                      lambda acc, i: acc + F.lit(1.0) / F.log2(i + F.lit(1))
                                      )).otherwise(F.lit(0.0))


def per_user_list_metrics(lists: DataFrame, n_rel: DataFrame, k_values=DEFAULT_K,
                          rank_col: str = "rank") -> DataFrame:
    """``lists`` (user_id, item_id, rank_col, hit) and ``n_rel`` (user_id, n_rel) to one row
    per (user, k) with precision, recall, ap and ndcg; users without n_rel are dropped."""
    w = Window.partitionBy("user_id").orderBy(F.col(rank_col).asc(), F.col("item_id").asc())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (lists.withColumn("pos", F.row_number().over(w))
              .withColumn("cum_hits", F.sum("hit").over(running)))
    per_k = (ranked.select("user_id", "pos", "hit", "cum_hits",
                           F.explode(_ks(k_values)).alias("k"))
             .where(F.col("pos") <= F.col("k"))
             .groupBy("user_id", "k")
             .agg(F.sum("hit").alias("hits"),
                  F.sum(F.col("hit") * F.col("cum_hits") / F.col("pos")).alias("ap_sum"),
                  F.sum(F.col("hit") / F.log2(F.col("pos") + F.lit(1))).alias("dcg")))
    m = F.least(F.col("n_rel"), F.col("k").cast("long")).cast("int")
    return (per_k.join(n_rel, "user_id")
            .select("user_id", "k", "n_rel",
                    (F.col("hits") / F.col("k")).alias("precision"),
                    (F.col("hits") / F.col("n_rel")).alias("recall"),
                    F.coalesce(F.try_divide(F.col("ap_sum"), m.cast("double")), F.lit(0.0))
                    .alias("ap"),
                    F.coalesce(F.try_divide(F.col("dcg"), ideal_dcg(m)), F.lit(0.0))
                    .alias("ndcg")))


def retrieval_metrics(candidates: DataFrame, relevant: DataFrame, total_items,
                      k_values=DEFAULT_K, model_name: str | None = None,
                      exclude_users_without_ground_truth: bool = True) -> DataFrame:
    """Per k: user means of precision, recall, MAP and NDCG over users with
    candidates (and, by default, with ground truth), coverage over all users,
    and the population counts. ``total_items`` is a number or a one-column
    DataFrame of catalog item ids."""
    spark = candidates.sparkSession
    ks = _k_table(spark, k_values)
    cands = candidates.select("user_id", "item_id", "rank")
    rel = relevant.select("user_id", "item_id").distinct()
    n_rel = rel.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rel"))
    lists = marked(dealt_by_user(cands), rel, "hit", "inner" if exclude_users_without_ground_truth else "left")
    if exclude_users_without_ground_truth:
        user_n_rel = n_rel
    else:
        user_n_rel = (cands.select("user_id").distinct().join(n_rel, "user_id", "left")
                      .withColumn("n_rel", F.coalesce(F.col("n_rel"), F.lit(0))))
    per_user = per_user_list_metrics(lists, user_n_rel, k_values)
    means = per_user.groupBy("k").agg(
        F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
        F.avg("ap").alias("map"), F.avg("ndcg").alias("ndcg"),
        F.count(F.lit(1)).alias("users_evaluated"),
        F.avg(F.col("n_rel").cast("double")).alias("avg_relevant_items_per_user"))
    item_best = cands.groupBy("item_id").agg(F.min("rank").alias("_r"))
    covered = (item_best.select("_r", F.explode(_ks(k_values)).alias("k"))
               .where(F.col("_r") <= F.col("k")).groupBy("k")
               .agg(F.count(F.lit(1)).alias("_covered")))
    rec_users = (cands.select("user_id").distinct()
                 .select(F.explode(_ks(k_values)).alias("k")).groupBy("k")
                 .agg(F.count(F.lit(1)).alias("users_with_recommendations")))
    gt_users = (n_rel.select(F.explode(_ks(k_values)).alias("k")).groupBy("k")
                .agg(F.count(F.lit(1)).alias("users_with_ground_truth")))
    if isinstance(total_items, DataFrame):
        catalog = (total_items.select(F.col(total_items.columns[0]).alias("_i")).distinct()
                   .select(F.explode(_ks(k_values)).alias("k")).groupBy("k")
                   .agg(F.count(F.lit(1)).alias("_total")))
    else:
        catalog = ks.withColumn("_total", F.lit(int(total_items)).cast("long"))
    out = (ks.join(means, "k", "left").join(covered, "k", "left").join(rec_users, "k", "left")
           .join(gt_users, "k", "left").join(catalog, "k", "left"))
    zero = F.lit(0.0)
    return out.select(
        F.lit(model_name).cast("string").alias("model_name"), F.col("k").cast("int"),
        F.coalesce("precision", zero).alias("precision"),
        F.coalesce("recall", zero).alias("recall"),
        F.coalesce("map", zero).alias("map"), F.coalesce("ndcg", zero).alias("ndcg"),
        F.coalesce(F.try_divide(F.col("_covered").cast("double"), F.col("_total").cast("double")),
                   zero).alias("coverage"),
        F.coalesce("users_evaluated", F.lit(0)).cast("long").alias("users_evaluated"),
        F.coalesce("users_with_recommendations", F.lit(0)).cast("long")
        .alias("users_with_recommendations"),
        F.coalesce("users_with_ground_truth", F.lit(0)).cast("long")
        .alias("users_with_ground_truth"),
        F.coalesce("avg_relevant_items_per_user", zero).alias("avg_relevant_items_per_user"))


def compare_retrievers(candidates: dict[str, DataFrame], relevant: DataFrame, total_items,
                       k_values=DEFAULT_K, exclude_users_without_ground_truth: bool = True
                       ) -> DataFrame:
    """Retrieval metrics of each named candidate table, stacked."""
    out = None
    for name, cands in candidates.items():
        m = retrieval_metrics(cands, relevant, total_items, k_values, model_name=name,
                              exclude_users_without_ground_truth=exclude_users_without_ground_truth)
        out = m if out is None else out.unionByName(m)
    return out


def ranker_metrics(scored: DataFrame, k_values=DEFAULT_K, model_name: str | None = None,
                   rank_col: str = "model_rank", target_col: str = "target") -> DataFrame:
    """Ranking metrics of a scored candidate table: the relevant items of a user are
    their own target-1 rows; users with none are dropped. No coverage."""
    rows = scored.select("user_id", "item_id", F.col(rank_col).alias("_rank"),
                         F.col(target_col).cast("int").alias("hit"))
    n_rel = (rows.groupBy("user_id").agg(F.sum("hit").cast("long").alias("n_rel"))
             .where(F.col("n_rel") > 0))
    per_user = per_user_list_metrics(rows, n_rel, k_values, rank_col="_rank")
    means = per_user.groupBy("k").agg(
        F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
        F.avg("ap").alias("map"), F.avg("ndcg").alias("ndcg"))
    return means.select(F.lit(model_name).cast("string").alias("model_name"),
                        F.col("k").cast("int"), "precision", "recall", "map", "ndcg")


def best_model(metrics: DataFrame, metric_names=("ndcg", "map"), k: int = 10) -> DataFrame:
    """Per metric, the model with the largest value at ``k``; ties go to the smallest
    model name."""
    at_k = metrics.where(F.col("k") == F.lit(k))
    long = at_k.unpivot(["model_name"], list(metric_names), "metric", "value")
    w = Window.partitionBy("metric").orderBy(F.col("value").desc(), F.col("model_name").asc())
    return (long.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("metric", "model_name", F.col("value").cast("double").alias("value")))


def served_list_metrics(responses: DataFrame, relevant: DataFrame, total_items: int, k: int, scoring_mode: str) -> DataFrame:
    """Means over the users of ``responses``, one for each and served for ``k``, by ``fallback_used``.

    An empty list counts as 0. ``relevant`` has distinct (user_id, item_id) rows; coverage
    is the share of ``total_items`` that was served to the users of the group.
    """
    n_rel = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rel"))
    items = responses.select("user_id", "fallback_used", F.inline("items"))
    lists = (items.join(relevant.select("user_id", "item_id", F.lit(1).alias("hit")), ["user_id", "item_id"], "left")
             .select("user_id", "item_id", "rank", F.coalesce("hit", F.lit(0)).alias("hit")))
    per_user = responses.select("user_id", "fallback_used").join(per_user_list_metrics(lists, n_rel, (k,)).drop("k"), "user_id", "left")
    mean = lambda c: F.avg(F.coalesce(c, F.lit(0.0)))
    means = per_user.groupBy("fallback_used").agg(
        mean("precision").alias("precision"), mean("recall").alias("recall"), mean("ap").alias("map"), mean("ndcg").alias("ndcg"),
        F.count(F.lit(1)).alias("users_evaluated"))
    covered = items.groupBy("fallback_used").agg(F.count_distinct("item_id").alias("covered"))
    share = F.coalesce(F.try_divide(F.col("covered").cast("double"), F.lit(float(total_items))), F.lit(0.0))
    return means.join(covered, "fallback_used", "left").select(
        F.lit(scoring_mode).alias("scoring_mode"), "fallback_used", F.lit(k).alias("k"), "precision", "recall", "map", "ndcg",
        share.alias("coverage"), "users_evaluated")
