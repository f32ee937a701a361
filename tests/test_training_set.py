import re

from tandemrec.functions.pairs import as_lists, dealt_by_user
from tandemrec.operators import training_set as ts


def cands(spark, data):
    return spark.createDataFrame(data, "user_id long, item_id long, retrieval_score double, rank int")


def test_merge_takes_max_score_min_rank_and_flags(spark):
    merged = ts.merge_candidates({ts.POPULARITY_SOURCE: cands(spark, [(1, 7, 0.5, 2)]),
                                  ts.ITEMKNN_SOURCE: cands(spark, [(1, 7, 0.8, 1)])}).first()
    assert (merged.max_retrieval_score, merged.min_rank, merged.retrieval_model_count,
            merged.came_from_popularity, merged.came_from_itemknn) == (0.8, 1, 2, 1, 1)


def labelled(spark, n_pos, n_neg):
    rows = [(1, i, 1) for i in range(n_pos)] + [(2, 1000 + i, 0) for i in range(n_neg)]
    return spark.createDataFrame(rows, "user_id long, item_id long, target int")


def test_sampling_keeps_positives_and_exact_negatives(spark):
    out = ts.sample_negatives(labelled(spark, 1, 10), negative_to_positive_ratio=2)
    assert sorted(r.target for r in out.collect()) == [0, 0, 1]


def test_sampling_without_positives_keeps_100(spark):
    assert ts.sample_negatives(labelled(spark, 0, 150)).count() == 100


def test_sampling_does_not_depend_on_partitioning(spark):
    df = labelled(spark, 7, 500)
    a = sorted(r.item_id for r in ts.sample_negatives(df.repartition(1)).collect())
    b = sorted(r.item_id for r in ts.sample_negatives(df.repartition(9)).collect())
    assert a == b and len(a) == 42


def test_cut_prefix_is_refined(spark, monkeypatch):
    df = labelled(spark, 7, 500)
    whole = sorted(ts.sample_negatives(df).collect())
    monkeypatch.setattr(ts, "PREFIX_DIGITS", 1)
    monkeypatch.setattr(ts, "NUMBERED_ROWS", 2)
    assert sorted(ts.sample_negatives(df).collect()) == whole


def test_candidates_are_dealt_once_by_user(spark):
    tables = {ts.POPULARITY_SOURCE: cands(spark, [(1, 7, 0.5, 1), (1, 8, 0.4, 2)]), ts.ITEMKNN_SOURCE: cands(spark, [(2, 7, 0.8, 1)])}
    later = spark.createDataFrame([(1, 8), (2, 9), (None, 7)], "user_id long, item_id long")
    out = ts.label_candidates(ts.merge_candidates(tables), later)
    assert sorted((r.user_id, r.item_id, r.target) for r in out.collect()) == [(1, 7, 0), (1, 8, 1), (2, 7, 0)]
    assert not re.search(r"hashpartitioning\(user_id#\d+L?, item_id", out._jdf.queryExecution().executedPlan().toString())


def test_candidates_are_shuffled_as_one_row_for_each_user(spark):
    lists = cands(spark, [(u, i, 0.5, i) for u in (1, 2, None) for i in range(1, 31)]).coalesce(1)
    dealt = as_lists(lists)
    assert sorted(((r.user_id or 0), len(r.item_id)) for r in dealt.collect()) == [(0, 30), (1, 30), (2, 30)]
    assert sorted(dealt_by_user(lists).collect(), key=str) == sorted(lists.collect(), key=str)
    plan = ts.merge_candidates({ts.ITEMKNN_SOURCE: lists})._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning") == 1 and plan.index("Generate inline") < plan.index("hashpartitioning") < plan.index("MapInArrow")
