import random

from tandemrec.operators import reading as rd

LOG = "impression_id long, user_id string, history string, impressions string"


def slow_rows(log, train, catalog):
    held = {}
    for *_, history, _ in train:
        for item in set((history or "").split()):
            held[item] = held.get(item, 0) + 1
    for number, user, history, shown in log:
        read = (history or "").split()
        for token in (shown or "").split():
            item, _, label = token.rpartition("-")
            if label.isdigit():
                share = [sum(catalog.get(i, (None, None))[c] == catalog[item][c] for i in read) / len(read)
                         if read and item in catalog else 0.0 for c in (0, 1)]
                yield number, user, item, int(int(label) == 1), len(read), held.get(item, 0), *share


def test_matches_brute_force(spark):
    rng = random.Random(4)
    catalog = {f"N{i}": (rng.choice("AaB"), rng.choice("xyz")) for i in range(20)}
    items = [*catalog, "N98", "N99", "N-7"]

    def log(n):
        return [(i // 2, f"U{rng.randint(0, 5)}", rng.choice([None, "", "  ", " ".join(rng.choices(items, k=rng.randint(1, 9)))]),
                 rng.choice([None, "", " ".join(f"{rng.choice(items)}-{rng.choice([0, 1, 2, 'x', ''])}" for _ in range(6))])) for i in range(n)]
    train, valid = log(80), log(40)
    news = spark.createDataFrame([(i, *c) for i, c in catalog.items()], "item_id string, category string, subcategory string")
    counts = rd.history_counts(spark.createDataFrame(train, LOG))
    for rows in (train, valid, []):
        got = rd.impression_ranking_rows(spark.createDataFrame(rows, LOG), news, counts).collect()
        assert sorted(map(tuple, got)) == sorted(slow_rows(rows, train, catalog))


def test_categories_of_histories_are_joined_last(spark):
    """Before that they would travel with every shown item through the joins with the catalog."""
    log = spark.createDataFrame([(1, "U1", "N1 N2", "N1-1")], LOG)
    news = spark.createDataFrame([("N1", "a", "x")], "item_id string, category string, subcategory string")
    plan = rd.impression_ranking_rows(log, news, rd.history_counts(log))._jdf.queryExecution().optimizedPlan().toString()
    last = next(line for line in plan.splitlines() if "Join" in line)
    assert "history_key" in last
