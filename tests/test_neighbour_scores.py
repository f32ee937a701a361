import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tandemrec.operators import neighbour_scores as ns


def made_up(user, item):
    """Random likes and neighbour lists in which equal scores are common; ids are made up for the test."""
    rng = random.Random(7)
    history = {(user(u), item(i)): rng.randint(0, 2) for u in range(60) for i in rng.sample(range(40), rng.choice([1, 3, 30]))}
    similar = {(item(i), item(j)): rng.choice([0.1, 0.25, 0.333333333]) for i in range(35) for j in rng.sample(range(60), 12) if i != j}
    return history, similar


def expected(history, similar, top_k, combine):
    found = defaultdict(list)
    for (u, i), positive in history.items():
        for (source, j), value in similar.items() if positive else ():
            if source == i and (u, j) not in history:
                found[u, j].append(value)
    lists = defaultdict(list)
    for (u, j), values in found.items():
        lists[u].append((-round(combine(values), 9), j))
    return sorted((u, j, -score, rank) for u, some in lists.items() for rank, (score, j) in enumerate(sorted(some)[:top_k], 1))


@pytest.mark.parametrize("kind, aggregation, entries", [("long", "sum", 10**8), ("string", "max", 10**8), ("string", "sum", 150)])
def test_scores_are_those_of_a_plain_sum(spark, monkeypatch, kind, aggregation, entries):
    monkeypatch.setattr(ns, "LIST_ENTRIES", entries)
    monkeypatch.setattr(ns, "GROUPS", 3)
    monkeypatch.setattr(ns, "CHUNK", 25)  # users span several batches
    name = (lambda k: k) if kind == "long" else (lambda k: f"N{k}")
    history, similar = made_up(name, name)
    out = ns.neighbour_scores(
        spark.createDataFrame([(u, i, n) for (u, i), n in history.items()], f"user_id {kind}, item_id {kind}, positive_rows long"),
        spark.createDataFrame([(i, j, s) for (i, j), s in similar.items()], f"item_id {kind}, similar_item_id {kind}, similarity double"),
        top_k=5, aggregation=aggregation)
    assert sorted(tuple(r) for r in out.select("user_id", "item_id", "retrieval_score", "rank").collect()) == \
        expected(history, similar, 5, sum if aggregation == "sum" else max)


def test_likes_and_neighbour_lists_are_not_multiplied_into_a_shuffled_table(spark):
    from tandemrec.operators.retrieval import itemknn_scores

    history = spark.createDataFrame([(1, 10, 1)], "user_id long, item_id long, positive_rows long")
    similar = spark.createDataFrame([(10, 20, 0.5)], "item_id long, similar_item_id long, similarity double")
    assert "Join" not in itemknn_scores(history, similar)._jdf.queryExecution().executedPlan().toString()


def test_many_rows_are_looked_up_in_the_catalog_at_once(monkeypatch):
    ids, lookups = pa.array(range(50)), []
    lists = ns.NeighbourLists(ids, [ids], [np.ones(50, np.int32)], np.ones(50, np.int64))
    monkeypatch.setattr(ns, "places", lambda some, among, found=ns.places: lookups.append(len(some)) or found(some, among))
    rows = pa.table({"user_id": list(range(50)), "item_id": list(range(1, 51)), "liked": [True] * 50})
    out = list(ns.coded(rows.to_batches(max_chunksize=5), lists, size=5))
    assert len(lookups) <= 4 and max(b.num_rows for b in out) == 5
    assert pa.Table.from_batches(out)["code"].to_pylist() == [*range(1, 50), -1]


def test_there_are_no_more_copies_of_the_lists_than_cores_can_use(spark):
    history = spark.createDataFrame([(1, 10, 1)], "user_id long, item_id long, positive_rows long")
    similar = spark.createDataFrame([(10, 20, 0.5)], "item_id long, similar_item_id long, similarity double")
    cores = max(8, spark.sparkContext.defaultParallelism)
    assert ns.neighbour_scores(history, similar, 5).rdd.getNumPartitions() == min(ns.GROUPS, cores)
