import math
import re

import pytest

from tandemrec.operators import evaluation as ev


def metrics_for(spark, recs, relevant, k, total_items=10):
    cands = spark.createDataFrame([(1, item, rank) for rank, item in recs],
                                  "user_id long, item_id long, rank int")
    rel = spark.createDataFrame([(1, i) for i in relevant], "user_id long, item_id long")
    return ev.retrieval_metrics(cands, rel, total_items, k_values=(k,)).first()


def test_precision_counts_hits_over_k(spark):
    assert metrics_for(spark, [(1, 1), (2, 2), (3, 3)], [2, 3, 4], 2).precision == 0.5


def test_recall_over_relevant(spark):
    assert metrics_for(spark, [(1, 1), (2, 2), (3, 3)], [2, 3, 4, 5], 3).recall == 0.5


def test_average_precision(spark):
    assert metrics_for(spark, [(1, 1), (2, 2), (3, 3)], [1, 3], 3).map == pytest.approx(5 / 6)


def test_ndcg(spark):
    m = metrics_for(spark, [(1, 1), (2, 2)], [2], 2)
    assert m.ndcg == pytest.approx(1 / math.log2(3))


def test_positions_ignore_rank_gaps_but_coverage_uses_stored_rank(spark):
    m = metrics_for(spark, [(1, 1), (5, 2)], [2], 2)
    assert m.precision == 0.5
    assert m.coverage == pytest.approx(1 / 10)


def test_coverage_over_catalog(spark):
    m = metrics_for(spark, [(1, 1), (2, 2), (3, 3)], [1], 2, total_items=10)
    assert m.coverage == pytest.approx(0.2)
    assert metrics_for(spark, [(1, 1)], [1], 2, total_items=0).coverage == 0.0


def test_users_without_ground_truth_are_not_evaluated(spark):
    cands = spark.createDataFrame([(1, 1, 1), (2, 1, 1)], "user_id long, item_id long, rank int")
    rel = spark.createDataFrame([(1, 1)], "user_id long, item_id long")
    m = ev.retrieval_metrics(cands, rel, 5, k_values=(10,)).first()
    assert m.users_evaluated == 1 and m.users_with_recommendations == 2
    assert m.precision == pytest.approx(0.1)


def test_best_model_ties_go_to_the_smallest_name(spark):
    df = spark.createDataFrame([("b", 10, 0.5, 0.1), ("a", 10, 0.5, 0.2)],
                               "model_name string, k int, ndcg double, map double")
    best = {r.metric: r.model_name for r in ev.best_model(df).collect()}
    assert best == {"ndcg": "a", "map": "a"}


def test_lists_are_joined_by_user_alone(spark):
    cands = spark.createDataFrame([(1, 5, 1), (2, 5, 1)], "user_id long, item_id long, rank int")
    out = ev.retrieval_metrics(cands, cands.where("user_id = 1").select("user_id", "item_id"), 10)
    assert not re.search(r"Join \[user_id#\d+L?, item_id", out._jdf.queryExecution().executedPlan().toString())
    assert {(r.users_evaluated, r.users_with_recommendations, r.recall) for r in out.collect()} == {(1, 2, 1.0)}


def test_lists_are_shuffled_as_one_row_for_each_user(spark):
    cands = spark.createDataFrame([(1, i, i) for i in range(1, 4)], "user_id long, item_id long, rank int")
    plan = ev.retrieval_metrics(cands, cands.select("user_id", "item_id"), 10)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(user_id.*\n(.*\n)?.*MapInArrow", plan)
