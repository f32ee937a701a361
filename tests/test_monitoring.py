import math
import random
import statistics

import pytest

from tandemrec.functions.ordering import running_sums
from tandemrec.session import work_dir


@pytest.fixture
def store(spark):
    def write(df, made=[0]):
        made[0] += 1
        path = f"{work_dir(spark)}/ordered-{id(made)}-{made[0]}"
        df.write.parquet(path)
        return spark.read.parquet(path)
    return write


def test_running_sums_over_several_ranges(spark, store):
    rows = [(g, i, random.Random(i).randint(0, 9)) for g in "ab" for i in range(300)]
    df = spark.createDataFrame(rows, "g string, i int, n int").repartition(5)
    got = {(r.g, r.i): r.upto for r in running_sums(df, ["g"], ["i"], {"n": "upto"}, store).collect()}
    assert got == {(g, i): sum(n for h, j, n in rows if h == g and j <= i) for g, i, _ in rows}


def served(request, user, items, fallback=False):
    return request, user, [(i, 1.0, k + 1, 1.0, ("itemknn",)) for k, i in enumerate(items)], fallback
