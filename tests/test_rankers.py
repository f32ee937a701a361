import numpy as np
import pytest
from pyspark.sql import functions as F

from tandemrec.operators import rankers as rk


def test_median_fill_is_exact(spark):
    df = spark.createDataFrame([(1.0, None), (None, None), (3.0, None)], "a double, b double")
    assert rk.fill_values(df, ["a", "b"]) == {"a": 2.0, "b": 0.0}


def test_medians_equal_those_of_sorted_columns(spark):
    rng = np.random.default_rng(3)
    columns = {"even": rng.normal(size=2000), "ties": rng.integers(0, 3, 2000).astype(float),
               "two": np.repeat([1.0, 2.0], 1000), "same": np.full(2000, 7.5)}
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(*columns.values())],
                               ", ".join(f"{c} double" for c in columns))
    for part in (df, df.where("even > 0.1"), df.limit(3)):
        wanted = part.agg(*[F.median(c).alias(c) for c in columns]).first().asDict()
        assert rk.fill_values(part, list(columns)) == wanted
    assert rk.exact_medians(df, ["even"], margin=0.0) == rk.exact_medians(df, ["even"])


def newton_logistic(x, y):
    """Minimise 0.5|w|^2 + sum log(1 + exp(-y(w.x + b))) with an unpenalised intercept."""
    z = np.hstack([x, np.ones((len(x), 1))])
    theta = np.zeros(z.shape[1])
    pen = np.eye(z.shape[1])
    pen[-1, -1] = 0.0
    t = np.where(y > 0, 1.0, 0.0)
    for _ in range(100):
        p = 1 / (1 + np.exp(-z @ theta))
        grad = z.T @ (p - t) + pen @ theta
        hess = z.T @ (z * (p * (1 - p))[:, None]) + pen
        theta -= np.linalg.solve(hess, grad)
    return theta


def test_logistic_matches_the_c1_objective(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(60, 2)) * np.array([3.0, 0.5]) + np.array([1.0, -2.0])
    y = (x[:, 0] + 2 * x[:, 1] + rng.normal(size=60) > -3.0).astype(int)
    rows = [(i, i, int(y[i]), float(x[i, 0]), float(x[i, 1])) for i in range(60)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, target int, f1 double, f2 double")
    feats = rk.feature_columns(df)
    assert feats == ["f1", "f2"]
    fitted = rk.fit_logistic(df, feats, rk.fill_values(df, feats))
    xs = (x - x.mean(axis=0)) / x.std(axis=0)
    theta = newton_logistic(xs, y)
    assert np.allclose(fitted.coefficients, theta[:2], atol=1e-5)
    assert fitted.intercept == pytest.approx(theta[2], abs=1e-5)


def test_one_class_gives_zero_scores(spark):
    df = spark.createDataFrame([(1, 1, 0, 1.0), (1, 2, 0, 2.0)],
                               "user_id long, item_id long, target int, f double")
    fitted = rk.fit_logistic(df, ["f"], {"f": 1.5})
    assert fitted.one_class and fitted.warnings
    assert {r.ranking_score for r in rk.score(fitted.model, df).collect()} == {0.0}


def test_saved_model_scores_the_same(spark, tmp_path):
    rows = [(i % 5, i, int(i % 3 == 0), float(i % 7), None if i % 4 == 0 else float(i))
            for i in range(40)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, target int, a double, b double")
    feats = rk.feature_columns(df)
    fitted = rk.fit_logistic(df, feats, rk.fill_values(df, feats))
    rk.save_model(fitted, str(tmp_path / "m"))
    loaded = rk.load_model(str(tmp_path / "m"))
    assert rk.model_features(loaded) == feats
    assert rk.model_fills(loaded) == fitted.fills
    a = sorted((r.item_id, round(r.ranking_score, 12)) for r in rk.score(fitted.model, df).collect())
    b = sorted((r.item_id, round(r.ranking_score, 12)) for r in rk.score(loaded, df).collect())
    assert a == b


def test_boosted_ranker_learns_planted_signal(spark):
    rows = [(i % 10, i, int(i % 4 == 0), float(i % 4 == 0) + 0.1 * (i % 3)) for i in range(200)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, target int, signal double")
    fitted = rk.fit_boosted(df, ["signal"], {"signal": 0.0}, max_iter=5, max_depth=2)
    report = rk.importance_report(spark, rk.fit_logistic(df, ["signal"], {"signal": 0.0}).model, fitted.model).first()
    assert report.logreg_coefficient > 0 and report.boosted_importance == pytest.approx(1.0)
    ranked = rk.rank_by_score(rk.score(fitted.model, df))
    per_user = (ranked.groupBy("user_id")
                .agg(F.max(F.when(F.col("target") == 1, F.col("model_rank"))).alias("last_pos"),
                     F.min(F.when(F.col("target") == 0, F.col("model_rank"))).alias("first_neg"))
                .where(F.col("last_pos").isNotNull()).collect())
    assert per_user and all(r.last_pos < r.first_neg for r in per_user)
