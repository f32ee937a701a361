import math

import pytest
from pyspark.sql import functions as F

from tandemrec.operators import interactions as inter


def ratings(spark, data):
    return spark.createDataFrame(data, "userId long, movieId long, rating double, timestamp long")


def test_labels_threshold_null_and_nan(spark):
    df = ratings(spark, [(1, 1, 3.0, 1), (1, 2, 4.0, 2), (1, 3, 5.0, 3), (1, 4, 2.0, 4),
                         (1, 5, None, 5), (1, 6, float("nan"), 6)])
    out = inter.labelled_interactions(df).orderBy("timestamp").collect()
    assert [r.label for r in out] == [0, 1, 1, 0, 0, 0]
    assert out[5].rating is None
    assert out[0].user_id == 1 and out[0].item_id == 1


def test_label_column_rules(spark):
    df = ratings(spark, [(1, 1, 3.0, 1)])
    with pytest.raises(ValueError):
        inter.implicit_labels(df.drop("rating"))
    with pytest.raises(ValueError):
        inter.implicit_labels(df.withColumn("label", F.lit(1)))


def test_split_by_global_time_order(spark):
    df = inter.labelled_interactions(ratings(spark, [(1, i, 4.0, 11 - i) for i in range(1, 11)]))
    s = inter.temporal_split(df)
    assert sorted(r.timestamp for r in s.train.collect()) == list(range(1, 9))
    assert [r.timestamp for r in s.valid.collect()] == [9]
    assert [r.timestamp for r in s.test.collect()] == [10]


def test_split_rejects_bad_sizes_and_tiny_input(spark):
    df = inter.labelled_interactions(ratings(spark, [(1, i, 4.0, i) for i in range(10)]))
    with pytest.raises(ValueError):
        inter.temporal_split(df, train_size=0.8, valid_size=0.2, test_size=0.1)
    tiny = inter.labelled_interactions(ratings(spark, [(1, 1, 4.0, 1), (1, 2, 4.0, 2)]))
    with pytest.raises(ValueError):
        inter.temporal_split(tiny)


def test_one_timestamp_is_cut_by_position_under_any_partitioning(spark):
    base = ratings(spark, [(u, 7, 4.0, 100) for u in range(10)])
    for parts in (1, 3, 7):
        s = inter.temporal_split(inter.labelled_interactions(base.repartition(parts)))
        assert (s.train.count(), s.valid.count(), s.test.count()) == (8, 1, 1)
        assert sorted(r.user_id for r in s.train.collect()) == list(range(8))


def test_identical_copies_straddle_the_cut(spark):
    # nine identical rows and one later row: the copies fall on both sides of a cut
    df = inter.labelled_interactions(ratings(spark, [(1, 1, 5.0, 1)] * 9 + [(2, 2, 1.0, 2)]))
    s = inter.temporal_split(df)
    assert (s.train.count(), s.valid.count(), s.test.count()) == (8, 1, 1)
    assert s.test.first().user_id == 2


def test_many_buckets_equal_one_bucket(spark):
    data = [(u % 13, u % 17, float(u % 5) + 0.5, (u * 7919) % 97) for u in range(400)]
    data += [(3, 3, None, 50)] * 5
    df = inter.labelled_interactions(ratings(spark, data))
    one = inter.temporal_split(df, rows_per_bucket=10_000)
    many = inter.temporal_split(df, rows_per_bucket=20)
    for part in ("train", "valid", "test"):
        a = sorted(map(tuple, one.part(part).collect()), key=str)
        b = sorted(map(tuple, many.part(part).collect()), key=str)
        assert a == b
    n = len(data)
    assert one.train.count() == math.floor(n * 0.8)
    full = many.full.groupBy("split").count().collect()
    assert sum(r["count"] for r in full) == n


def test_split_summary_rows(spark):
    df = inter.labelled_interactions(ratings(spark, [(1, i, 4.0 if i % 2 else 1.0, i)
                                                     for i in range(1, 11)]))
    summ = {r.split: r for r in inter.split_summary(inter.temporal_split(df).full).collect()}
    assert summ["all"].rows == 10 and summ["train"].rows == 8
    assert summ["test"].min_timestamp == 10
