import math

from pyspark.sql import functions as F

from tandemrec.operators import retrieval as ret


def history(spark, data):
    """(user, item, label) train rows to the per-pair history table."""
    df = spark.createDataFrame(data, "user_id long, item_id long, label int")
    return ret.user_item_history(df)


def test_pool_orders_by_ratio_then_count(spark):
    items = spark.createDataFrame([(1, 0.5, 100), (2, 0.9, 10), (3, 0.9, 50)],
                                  "item_id long, item_positive_ratio double, item_rating_count long")
    pool = ret.popularity_pool(items).orderBy("popularity_rank").collect()
    assert [r.item_id for r in pool] == [3, 2, 1]
    assert [r.popularity_rank for r in pool] == [1, 2, 3]


def pool4(spark):
    return spark.createDataFrame([(10, 0.9, 1), (20, 0.8, 2), (30, 0.7, 3), (40, 0.6, 4)],
                                 "item_id long, retrieval_score double, popularity_rank int")


def test_popular_for_users_skips_seen_and_serves_unknown(spark):
    seen = spark.createDataFrame([(1, 10), (1, 20)], "user_id long, item_id long")
    users = spark.createDataFrame([(1,), (2,)], "user_id long")
    out = ret.popular_for_users(users, pool4(spark), seen, top_k=2)
    got = sorted((r.user_id, r.rank, r.item_id) for r in out.collect())
    assert got == [(1, 1, 30), (1, 2, 40), (2, 1, 10), (2, 2, 20)]


def test_pool_is_cut_before_the_filter(spark):
    seen = spark.createDataFrame([(1, 10), (1, 20), (1, 30)], "user_id long, item_id long")
    users = spark.createDataFrame([(1,)], "user_id long")
    out = ret.popular_for_users(users, pool4(spark), seen, top_k=5).collect()
    assert [(r.item_id, r.rank) for r in out] == [(40, 1)]


def test_similarity_of_two_users_liking_two_items(spark):
    h = history(spark, [(1, 10, 1), (1, 20, 1), (2, 10, 1), (2, 20, 1)])
    sims = ret.item_similarity(ret.user_item_weights(h)).collect()
    assert sorted((r.item_id, r.similar_item_id, r.similarity) for r in sims) == [
        (10, 20, 1.0), (20, 10, 1.0)]
    h0 = history(spark, [(1, 10, 0), (1, 20, 0)])
    assert ret.item_similarity(ret.user_item_weights(h0)).count() == 0


def test_repeated_positives_count_as_weights(spark):
    h = history(spark, [(1, 1, 1), (1, 1, 1), (1, 2, 1), (2, 1, 1)])
    sims = {(r.item_id, r.similar_item_id): r.similarity
            for r in ret.item_similarity(ret.user_item_weights(h)).collect()}
    assert abs(sims[(1, 2)] - 2 / math.sqrt(5)) < 1e-9


def test_minimum_similarity_is_strict(spark):
    h = history(spark, [(1, 10, 1), (1, 20, 1), (2, 10, 1), (2, 20, 1)])
    assert ret.item_similarity(ret.user_item_weights(h), min_similarity=1.0).count() == 0


def test_heavy_user_blocks_give_the_same_similarities(spark):
    data = [(1, i, 1) for i in range(60)] + [(u, (u * 7) % 60, 1) for u in range(2, 40)]
    data += [(u, (u * 11) % 60, 1) for u in range(2, 40)]
    w = ret.user_item_weights(history(spark, data))
    plain = ret.item_similarity(w, block_items=10_000).collect()
    blocked = ret.item_similarity(w, block_items=7).collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, blocked))


def test_itemknn_drops_seen_items_and_aggregates(spark):
    h = history(spark, [(1, 10, 1), (1, 20, 0)])
    sims = spark.createDataFrame([(10, 20, 0.9, 1), (10, 30, 0.5, 2)],
                                 "item_id long, similar_item_id long, similarity double, rank int")
    out = ret.itemknn_scores(h, sims).collect()
    assert [(r.item_id, r.rank) for r in out] == [(30, 1)]
    h2 = history(spark, [(1, 10, 1), (1, 11, 1)])
    sims2 = spark.createDataFrame([(10, 30, 0.5, 1), (11, 30, 0.4, 1)],
                                  "item_id long, similar_item_id long, similarity double, rank int")
    assert ret.itemknn_scores(h2, sims2).first().retrieval_score == 0.9
    assert ret.itemknn_scores(h2, sims2, aggregation="max").first().retrieval_score == 0.5


def test_users_without_neighbours_get_their_popularity_rows(spark):
    h = history(spark, [(1, 10, 0), (2, 10, 1), (2, 20, 1)])
    sims = ret.item_similarity(ret.user_item_weights(h))
    out = ret.itemknn_candidates(h, sims, pool4(spark), top_k=2, popularity_top_k=2)
    u1 = sorted((r.rank, r.item_id, r.retrieval_model) for r in out.where(F.col("user_id") == 1)
                .collect())
    assert u1 == [(1, 20, "fallback_popularity"), (2, 30, "fallback_popularity")]


def test_only_fallback_lists_are_stored_again(spark):
    history = spark.createDataFrame([(1, 10, 1), (2, 11, 0)], "user_id long, item_id long, positive_rows long")
    knn = spark.createDataFrame([(1, 3, 0.5, 1, "m")], "user_id long, item_id long, retrieval_score double, rank int, retrieval_model string")
    stored = []
    out = ret.itemknn_candidates(history, None, pool4(spark), knn=knn, store=lambda df: stored.append(df) or df)
    assert {r.user_id for r in stored[0].collect()} == {2} and {r.user_id for r in out.collect()} == {1, 2}


def test_similarity_work_is_dealt_by_pairs(spark, monkeypatch):
    monkeypatch.setattr(ret, "PAIRS_PER_TASK", 2)
    weights = spark.createDataFrame([(u, i, 1) for u in range(3) for i in range(3)], "user_id long, item_id long, weight long")
    out = ret.item_similarity(weights)
    assert ", 5), REPARTITION_BY_NUM" in out._jdf.queryExecution().executedPlan().toString()  # 9 pairs
    assert {r.similarity for r in out.collect()} == {1.0} and out.count() == 6


def test_pairs_are_added_up_in_both_directions(spark, monkeypatch):
    monkeypatch.setattr(ret, "PAIRS_PER_TASK", 2)
    pairs = spark.createDataFrame([("a", "b", 1.0), ("a", "c", 2.0), ("b", "c", 4.0), ("a", "b", 8.0)], "i string, j string, dot double")
    sums = ret.pair_sums(pairs)
    assert sorted(map(tuple, sums.collect())) == [("a", "b", 9.0), ("a", "c", 2.0), ("b", "a", 9.0), ("b", "c", 4.0), ("c", "a", 2.0), ("c", "b", 4.0)]
    assert sums._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("Exchange") == 1


def test_item_pairs_are_not_shuffled_to_look_up_norms(spark):
    weights = spark.range(0, 4000, numPartitions=40).selectExpr("id % 400 as user_id", "id % 97 as item_id", "1 as weight").distinct()
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        plan = ret.item_similarity(weights.repartition(40))._jdf.queryExecution()
        plan.toRdd().count()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    final = plan.executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("BroadcastHashJoin [item_id") == 1 and final.count("BroadcastHashJoin [similar_item_id") == 1
