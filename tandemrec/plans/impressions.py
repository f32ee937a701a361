"""Stages on news impression logs: conversion, catalog merge, click-based retrieval
and its evaluation.

The impression adapter turns each log row's tokens into click interactions;
the same retrieval operators as for ratings (history, cosine neighbours, pool
lists, metrics) then run on string item and user ids.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandemrec.operators import evaluation as ev
from tandemrec.functions.tokens import words
from tandemrec.operators import impressions as imp
from tandemrec.operators import quality as q
from tandemrec.operators import rankers as rk
from tandemrec.operators import reading as rd
from tandemrec.operators import retrieval as ret
from tandemrec.operators import vectors as vec
from tandemrec.plans.offline import new_output_dir
from tandemrec.session import path_exists
from tandemrec.sources.files import write_metrics
from tandemrec.sources.tables import read_table, table_path


class ImpressionPipeline:
    """Stages over one folder holding behaviors_* and news_* tables, built lazily."""

    def __init__(self, spark: SparkSession, data_dir: str, pool_size: int = 500,
                 top_k: int = 50, max_neighbors: int = 100, run_time: datetime | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.pool_size = pool_size
        self.top_k = top_k
        self.max_neighbors = max_neighbors
        self.run_time = run_time or datetime.now(timezone.utc)
        self.stage_dir = new_output_dir(spark, "impression-stages")

    def table(self, name: str, required: bool = True) -> DataFrame | None:
        if not required and not path_exists(self.spark, table_path(self.data_dir, name)):
            return None
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def behaviors_train(self) -> DataFrame:
        return self.table("behaviors_train")

    @cached_property
    def behaviors_valid(self) -> DataFrame | None:
        return self.table("behaviors_valid", required=False)

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """Write a stage that later steps read several times and read it back."""
        path = f"{self.stage_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    @cached_property
    def train(self) -> DataFrame:
        return self.stored(imp.impression_interactions(self.behaviors_train), "train_interactions")

    @cached_property
    def valid(self) -> DataFrame:
        return self.stored(imp.impression_interactions(self.behaviors_valid), "valid_interactions")

    @cached_property
    def catalog(self) -> DataFrame:
        return imp.item_catalog(self.table("news_train"), self.table("news_valid", required=False))

    def summaries(self) -> DataFrame:
        logs = [self.behaviors_train] + ([self.behaviors_valid] if self.behaviors_valid is not None
                                         else [])
        out = imp.impression_summary(logs[0])
        for extra in logs[1:]:
            out = out.unionByName(imp.impression_summary(extra))
        return out

    @cached_property
    def history(self) -> DataFrame:
        return self.stored(ret.user_item_history(self.train), "history")

    @cached_property
    def pool(self) -> DataFrame:
        return self.stored(imp.click_popularity_pool(self.train, pool_size=self.pool_size), "pool")

    @cached_property
    def similarity(self) -> DataFrame:
        return self.stored(ret.item_similarity(ret.user_item_weights(self.history),
                                               max_neighbors=self.max_neighbors), "item_similarity")

    @cached_property
    def itemknn_candidates(self) -> DataFrame:
        knn = self.stored(ret.itemknn_scores(self.history, self.similarity, top_k=self.top_k),
                          "itemknn_scores")
        return ret.itemknn_candidates(
            self.history, self.similarity, self.pool, top_k=self.top_k, popularity_top_k=self.top_k,
            generated_at=self.run_time, knn=knn, store=lambda df: self.stored(df, "itemknn_fallback"))

    @cached_property
    def popularity_candidates(self) -> DataFrame:
        return self.stored(ret.popularity_candidates(self.history, self.pool, top_k=self.top_k,
                                                     generated_at=self.run_time),
                           "popularity_candidates")


def job_impressions(p: ImpressionPipeline, out_dir: str) -> DataFrame:
    """Write train and valid interactions, the merged catalog, both logs' summaries and
    the count of skipped malformed tokens; return the stored train interactions."""
    for name, log in (("train", p.behaviors_train), ("valid", p.behaviors_valid)):
        if log is not None:
            (imp.impression_interactions(log).write.mode("overwrite")
             .parquet(f"{out_dir}/{name}_interactions"))
    p.catalog.write.mode("overwrite").parquet(f"{out_dir}/items")
    p.summaries().write.mode("overwrite").parquet(f"{out_dir}/impressions")
    skipped = imp.malformed_tokens(p.behaviors_train).withColumn("log", F.lit("behaviors_train"))
    if p.behaviors_valid is not None:
        skipped = skipped.unionByName(imp.malformed_tokens(p.behaviors_valid)
                                      .withColumn("log", F.lit("behaviors_valid")))
    skipped.write.mode("overwrite").parquet(f"{out_dir}/malformed_tokens")
    return p.spark.read.parquet(f"{out_dir}/train_interactions")


def prepare_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_impressions(ImpressionPipeline(spark, data_dir),
                           new_output_dir(spark, "impressions"))


def impression_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ImpressionPipeline(spark, data_dir).summaries()


def news_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return ImpressionPipeline(spark, data_dir).catalog


def validate_impression_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    p = ImpressionPipeline(spark, data_dir)
    names = ["behaviors_train", "behaviors_valid", "news_train", "news_valid"]
    return q.validate_impression_inputs({n: p.table(n, required=False) for n in names})


def validate_impression_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    p = ImpressionPipeline(spark, data_dir)
    return q.validate_impression_outputs(p.train, p.catalog)


def news_popularity_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    return ImpressionPipeline(spark, data_dir).pool


def impression_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ImpressionPipeline(spark, data_dir).similarity


def impression_itemknn_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ImpressionPipeline(spark, data_dir).itemknn_candidates


def evaluate_impression_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity and item-KNN news candidates against valid-log clicks at k 10 and 50."""
    p = ImpressionPipeline(spark, data_dir)
    relevant = ev.ground_truth(p.valid)
    return ev.compare_retrievers({"popularity": p.popularity_candidates,
                                  "itemknn_cosine": p.itemknn_candidates},
                                 relevant, p.train.select("item_id"))


def impression_ctr_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    p = ImpressionPipeline(spark, data_dir)
    return imp.ctr_by_category(p.train, p.catalog)


def job_impression_ranking_set(p: ImpressionPipeline, out_dir: str) -> DataFrame:
    """Store labelled ranking rows of both logs, one folder for each ``split``."""
    counts = rd.history_counts(p.behaviors_train)
    sets = None
    for split, log in (("train", p.behaviors_train), ("valid", p.behaviors_valid)):
        if log is not None:
            rows = rd.impression_ranking_rows(log, p.catalog, counts).select(F.lit(split).alias("split"), "*")
            sets = rows if sets is None else sets.unionByName(rows)
    sets.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/ranking_set")
    return p.spark.read.schema(sets.schema).parquet(f"{out_dir}/ranking_set").select(*sets.columns)


def build_impression_ranking_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every news item that was shown, whether it was clicked, and how it fits what the reader had read."""
    return job_impression_ranking_set(ImpressionPipeline(spark, data_dir), new_output_dir(spark, "impression-ranking"))


def train_impression_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a click ranker on the train log and hold its order of the valid log's impressions against popularity."""
    p, out_dir = ImpressionPipeline(spark, data_dir), new_output_dir(spark, "impression-ranker")
    rows = job_impression_ranking_set(p, out_dir)
    fitted = rk.fit_logistic(rows.where("split = 'train'"), rd.FEATURES, dict.fromkeys(rd.FEATURES, 0.0))  # none is ever null
    rk.save_model(fitted, f"{out_dir}/model")
    # An impression takes the place of a user: its items are what is ranked.
    shown = (rows.where("split = 'valid'").groupBy(F.col("impression_id").alias("user_id"), "item_id")
             .agg(F.max("target").alias("target"), *[F.max(c).alias(c) for c in rd.FEATURES]))
    scored = p.stored(rk.score(rk.load_model(f"{out_dir}/model"), shown), "scored")
    orders = {"logreg": F.round(F.col(rk.SCORE_COL), 9), "popularity": F.col("item_history_count")}
    metrics = None
    for name, order in orders.items():
        found = ev.ranker_metrics(rk.rank_by_score(scored.withColumn("order", order), "order"), model_name=name)
        metrics = found if metrics is None else metrics.unionByName(found)
    write_metrics(metrics, f"{out_dir}/metrics_csv", f"{out_dir}/metrics_json")
    return spark.read.schema(metrics.schema).json(f"{out_dir}/metrics_json")


def build_new_article_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every reader the articles that nobody was shown yet and whose text is most like what they read."""
    p, out_dir = ImpressionPipeline(spark, data_dir), new_output_dir(spark, "new-articles")
    catalog = p.stored(p.catalog, "catalog")
    vectors = p.stored(vec.text_vectors(catalog, "item_id", ["category", "subcategory", "title", "abstract"]), "text_vectors")
    clicked = p.train.where("label = 1").select("user_id", "item_id")
    history = p.behaviors_train.select("user_id", F.explode(words("history")).alias("item_id"))
    read = p.stored(clicked.unionByName(history).distinct().join(catalog.select("item_id"), "item_id"), "read_articles")
    new = vectors.join(p.train.select("item_id"), "item_id", "left_anti")
    nearest = vec.nearest_items(p.stored(vec.reader_profiles(read, vectors), "profiles"), p.stored(vec.as_lists(new, "item_id"), "new_articles"),
                                p.top_k, positive_only=True)
    found = p.stored(ret.with_run_time(nearest.withColumn("retrieval_model", F.lit("content_v1")), p.run_time), "checked_candidates")
    q.raise_on_errors(q.validate_candidates(found, "new_articles"))
    found.write.mode("overwrite").parquet(f"{out_dir}/new_article_candidates")
    return spark.read.schema(found.schema).parquet(f"{out_dir}/new_article_candidates")
