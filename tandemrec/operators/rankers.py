"""Pointwise rankers on MLlib: feature preparation, fitting, scoring and storage.

A fitted ranker is one ``PipelineModel``: a ``SQLTransformer`` that fills nulls
with the train medians (and, for the logistic ranker, standardises by the train
mean and population standard deviation), a ``VectorAssembler`` holding the
feature order, and the classifier. Saving and loading the pipeline therefore
keeps scoring identical to training.

The logistic ranker minimises ``0.5*|w|^2 + sum log(1 + exp(-y(w.x + b)))`` on
standardised features: MLlib's objective divided by n, so ``regParam = 1/n``
with no elastic net and no further standardisation. The boosted ranker is
``GBTClassifier`` with classes weighted by ``largest class / class size``.
A training set with one class gives a constant-zero scorer.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXCLUDED_COLUMNS = ("user_id", "item_id", "target")
PREFIX = "__x_"
FEATURES_VEC = "__features"
SCORE_COL = "ranking_score"


def feature_columns(df: DataFrame, exclude=EXCLUDED_COLUMNS) -> list[str]:
    """Numeric columns in column order, minus the excluded ones."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def fill_values(train: DataFrame, features: list[str], approximate: bool = False,
                accuracy: int = 10_000) -> dict[str, float]:
    """Median of each feature's non-null train values (0.0 when all are null).

    Exact medians average the two middle values; ``approximate`` uses
    ``percentile_approx`` for sets too large for an exact per-column median.
    """
    if not features:
        return {}
    if approximate:
        aggs = [F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c)
                for c in features]
    else:
        return exact_medians(train, features)
    row = train.agg(*aggs).first()
    return {c: float(row[c]) if row[c] is not None else 0.0 for c in features}


def exact_medians(df: DataFrame, columns: list[str], margin: float = 2e-4) -> dict[str, float]:
    """Exact median of each column's non-null values, 0.0 when there are none.

    Approximate quantiles bracket each median. What lies below a bracket is
    counted, and only the distinct values inside it are put in order, so no task
    holds a column. A median outside its bracket is searched again in a wider one.
    """
    values = df.select(*[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(columns)])
    places = range(len(columns))
    around = [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)]
    found = values.agg(*[F.percentile_approx(f"v{i}", around, 10_000).alias(f"v{i}") for i in places]).first()
    low = {i: found[i][0] for i in places if found[i]}
    high = {i: found[i][1] for i in places if found[i]}
    medians = {c: 0.0 for i, c in enumerate(columns) if i not in low}
    if not low:
        return medians
    sizes = values.agg(*[F.count(f"v{i}").alias(f"n{i}") for i in low],
                       *[F.count_if(F.col(f"v{i}") < F.lit(low[i])).alias(f"b{i}") for i in low]).first()
    inside = F.array(*[F.when(F.col(f"v{i}").between(low[i], high[i]),
                              F.struct(F.lit(i).alias("place"), F.col(f"v{i}").alias("value"))) for i in low])
    counts = values.select(F.inline(F.filter(inside, lambda v: v.isNotNull()))).groupBy("place", "value").count()
    middle = F.create_map(*[F.lit(x) for i in low for x in (i, float(sizes[f"n{i}"] - 1) / 2 - sizes[f"b{i}"])])
    upto = F.sum("count").over(Window.partitionBy("place").orderBy("value"))
    # Values are numbered from 0; of an even number of values the two around the middle count.
    near = (counts.withColumns({"upto": upto, "middle": middle[F.col("place")]})
            .where((F.ceil("middle") >= F.col("upto") - F.col("count")) & (F.floor("middle") < F.col("upto")))
            .groupBy("place").agg(F.min("value").alias("a"), F.max("value").alias("b"),
                                  F.min(F.col("upto") - F.col("count")).alias("first"), F.max("upto").alias("end"),
                                  F.first("middle").alias("middle")))
    for r in near.collect():
        if r["first"] <= r["middle"] - r["middle"] % 1 and r["middle"] <= r["end"] - 1:
            medians[columns[r["place"]]] = 0.5 * r["a"] + 0.5 * r["b"]
    left = [c for c in columns if c not in medians]
    return medians | (exact_medians(df, left, max(margin * 10, 2e-4)) if left else {})


def fill_values_frame(spark, features: list[str], fills: dict[str, float]) -> DataFrame:
    from tandemrec.functions.frames import literal_frame

    rows = [(c, i + 1, float(fills[c])) for i, c in enumerate(features)]
    return literal_frame(spark, rows, "feature string, position int, fill_value double")


def _q(name: str) -> str:
    return f"`{name}`"


def _filled_sql(features, fills, means=None, stds=None) -> str:
    exprs = []
    for c in features:
        e = f"coalesce(CAST({_q(c)} AS DOUBLE), CAST({float(fills[c])!r} AS DOUBLE))"
        if means is not None:
            e = f"(({e}) - CAST({float(means[c])!r} AS DOUBLE)) / CAST({float(stds[c])!r} AS DOUBLE)"
        exprs.append(f"{e} AS {_q(PREFIX + c)}")
    return "SELECT *, " + ", ".join(exprs) + " FROM __THIS__"


def _filled(df: DataFrame, features, fills) -> DataFrame:
    return df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(float(fills[c]))).alias(c)
                       for c in features], F.col("target"))


@dataclass
class FittedRanker:
    model: PipelineModel
    features: list[str]
    fills: dict[str, float]
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)
    coefficients: list[float] = field(default_factory=list)
    intercept: float = 0.0
    one_class: bool = False
    warnings: list[str] = field(default_factory=list)


def _constant_zero(features, fills) -> PipelineModel:
    stmt = f"SELECT *, CAST(0.0 AS DOUBLE) AS {SCORE_COL} FROM __THIS__"
    return PipelineModel(stages=[SQLTransformer(statement=_filled_sql(features, fills)),
                                 SQLTransformer(statement=stmt)])


def _class_counts(train: DataFrame, target_col: str) -> dict[int, int]:
    return {int(r[0]): int(r[1]) for r in
            train.groupBy(target_col).count().collect() if r[0] is not None}


def fit_logistic(train: DataFrame, features: list[str], fills: dict[str, float],
                 target_col: str = "target", max_iter: int = 1000, tol: float = 1e-9
                 ) -> FittedRanker:
    """Standardised L2 logistic regression with C = 1 and an unpenalised intercept."""
    counts = _class_counts(train, target_col)
    filled = _filled(train.withColumnRenamed(target_col, "target"), features, fills)
    stats = filled.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(features)],
                       *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(features)],
                       F.count(F.lit(1)).alias("n")).first()
    means = {c: float(stats[f"m_{i}"] or 0.0) for i, c in enumerate(features)}
    stds = {c: (float(stats[f"s_{i}"]) if stats[f"s_{i}"] else 1.0) or 1.0
            for i, c in enumerate(features)}
    n = int(stats["n"])
    if len(counts) < 2:
        return FittedRanker(_constant_zero(features, fills), features, fills, means, stds,
                            [0.0] * len(features), 0.0, True,
                            ["training set has one class; scores are 0"])
    pipeline = Pipeline(stages=[
        SQLTransformer(statement=_filled_sql(features, fills, means, stds)),
        VectorAssembler(inputCols=[PREFIX + c for c in features], outputCol=FEATURES_VEC),
        LogisticRegression(featuresCol=FEATURES_VEC, labelCol=target_col, regParam=1.0 / n,
                           elasticNetParam=0.0, standardization=False, fitIntercept=True,
                           maxIter=max_iter, tol=tol, family="binomial"),
    ])
    model = pipeline.fit(train.withColumn(target_col, F.col(target_col).cast("double")))
    lr = model.stages[-1]
    return FittedRanker(model, features, fills, means, stds,
                        [float(v) for v in lr.coefficients.toArray()], float(lr.intercept))


def fit_boosted(train: DataFrame, features: list[str], fills: dict[str, float],
                target_col: str = "target", max_iter: int = 100, max_depth: int = 6,
                seed: int = 42) -> FittedRanker:
    """Gradient-boosted trees, classes weighted by largest class size / class size."""
    counts = _class_counts(train, target_col)
    if len(counts) < 2:
        return FittedRanker(_constant_zero(features, fills), features, fills, one_class=True,
                            warnings=["training set has one class; scores are 0"])
    largest = max(counts.values())
    weight = F.lit(0.0)
    for cls, cnt in counts.items():
        weight = F.when(F.col(target_col) == F.lit(cls), F.lit(largest / cnt)).otherwise(weight)
    pipeline = Pipeline(stages=[
        SQLTransformer(statement=_filled_sql(features, fills)),
        VectorAssembler(inputCols=[PREFIX + c for c in features], outputCol=FEATURES_VEC),
        GBTClassifier(featuresCol=FEATURES_VEC, labelCol=target_col, weightCol="__w",
                      maxIter=max_iter, maxDepth=max_depth, seed=seed),
    ])
    data = (train.withColumn(target_col, F.col(target_col).cast("double"))
            .withColumn("__w", weight))
    return FittedRanker(pipeline.fit(data), features, fills)


def score(model: PipelineModel, df: DataFrame, score_col: str = SCORE_COL) -> DataFrame:
    """Add P(class 1); a model without probabilities gives its decision value, else its
    prediction. Helper columns of the pipeline are dropped."""
    out = model.transform(df)
    if "probability" in out.columns:
        s = vector_to_array("probability")[1]
    elif "rawPrediction" in out.columns:
        s = vector_to_array("rawPrediction")[1]
    elif "prediction" in out.columns:
        s = F.col("prediction").cast("double")
    else:
        s = F.col(score_col)
    out = out.withColumn("__s", s)
    drop = [c for c in out.columns if c.startswith("__x_") or c in (
        FEATURES_VEC, "probability", "rawPrediction", "prediction", score_col)]
    return out.drop(*drop).withColumnRenamed("__s", score_col)


def decision_values(model: PipelineModel, df: DataFrame, value_col: str = "z") -> DataFrame:
    """``(target, z)`` with z = w.x + b of a logistic ranker; 0 for a model that saw one class."""
    out = model.transform(df)
    z = vector_to_array("rawPrediction")[1] if "rawPrediction" in out.columns else F.lit(0.0)
    return out.select("target", z.alias(value_col))


def rank_by_score(scored: DataFrame, score_col: str = SCORE_COL, rank_col: str = "model_rank"
                  ) -> DataFrame:
    """``model_rank`` 1..n per user by score desc, then item id."""
    w = Window.partitionBy("user_id").orderBy(F.col(score_col).desc(), F.col("item_id").asc())
    return scored.withColumn(rank_col, F.row_number().over(w))


def coefficient_report(spark, fitted: FittedRanker) -> DataFrame:
    """Per feature in model order: fill value, mean, std and coefficient, then the
    intercept row."""
    from tandemrec.functions.frames import literal_frame

    rows = [(c, fitted.fills[c], fitted.means.get(c, 0.0), fitted.stds.get(c, 1.0),
             fitted.coefficients[i] if fitted.coefficients else 0.0)
            for i, c in enumerate(fitted.features)]
    rows.append(("(intercept)", 0.0, 0.0, 1.0, fitted.intercept))
    return literal_frame(spark, rows, "feature string, fill_value double, mean double, "
                                      "std double, coefficient double")


def save_model(fitted: FittedRanker, path: str) -> None:
    """Store the pipeline; it carries the feature order and fill values."""
    fitted.model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def model_features(model: PipelineModel) -> list[str]:
    """Feature order of a stored ranker."""
    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            return [c[len(PREFIX):] for c in stage.getInputCols()]
    stmt = model.stages[0].getStatement()
    return re.findall(r"AS `" + PREFIX + r"([^`]*)`", stmt)


def model_fills(model: PipelineModel) -> dict[str, float]:
    """Fill values of a stored ranker, by feature."""
    found = re.findall(r"coalesce\(CAST\(`([^`]*)` AS DOUBLE\), CAST\((\S+) AS DOUBLE\)\)",
                       model.stages[0].getStatement())
    return {name: float(value) for name, value in found}


def importance_report(spark, logistic: PipelineModel, boosted: PipelineModel) -> DataFrame:
    """Per feature, its standardised logistic coefficient and its share in what the trees
    gained from their splits; 0 for a model that was fitted on one class."""
    from tandemrec.functions.frames import literal_frame

    features = model_features(logistic)
    weights = getattr(logistic.stages[-1], "coefficients", [0.0] * len(features))
    shares = getattr(boosted.stages[-1], "featureImportances", [0.0] * len(features))
    return literal_frame(spark, [(c, float(weights[i]), float(shares[i])) for i, c in enumerate(features)],
                         "feature string, logreg_coefficient double, boosted_importance double")
