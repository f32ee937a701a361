"""Bulk serving and feedback jobs over request and event tables.

``serve_batch`` is the one serving path: batch jobs call it on a whole request
table, the streaming job on each micro-batch. Responses are written before the
logs, and every table of a batch is written into its own ``batch_id``
partition with dynamic partition overwrite, so re-running a batch replaces
its rows instead of adding them again.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandemrec.operators import feedback as fb
from tandemrec.operators import rankers as rk
from tandemrec.operators import serving as sv
from tandemrec.plans.offline import RatingPipeline, new_output_dir
from tandemrec.session import path_exists, shuffles_dropped
from tandemrec.sources.tables import read_table


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the ``batch_id`` partition of the table at ``path``."""
    with shuffles_dropped(df.sparkSession):
        (df.withColumn("batch_id", F.lit(int(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))


def read_responses(spark: SparkSession, out_dir: str) -> DataFrame:
    """Stored responses with their ``batch_id``; none if no request was accepted so far."""
    schema = (f"request_id string, user_id long, items {sv.ITEM_TYPE}, model_version string, "
              "fallback_used boolean, scoring_mode string, warnings array<string>, batch_id int")
    return spark.read.schema(schema).parquet(f"{out_dir}/responses")


def serve_batch(requests: DataFrame, p: RatingPipeline, model=None, features=None,
                fills=None) -> DataFrame:
    """Responses for one batch of raw requests; with a model, candidates are re-scored
    and a scoring failure falls back to retrieval order with a warning."""
    acc = sv.accepted_requests(requests)
    cands = sv.request_candidates(acc, p.itemknn_candidates, p.pool,
                                  p.history.select("user_id", "item_id"))
    if model is None:
        return sv.retrieval_only(acc, cands)
    try:
        feats = sv.request_features(cands, p.user_features, p.item_features, features, fills)
        scored = rk.score(model, feats)
        scored = p.stored(scored.select("request_id", "user_id", "item_id", "retrieval_score",
                                        "rank", "fallback_used", "ranking_score"),
                          f"scored_requests_{datetime.now().strftime('%H%M%S%f')}")
        return sv.ranker_ordered(acc, scored)
    except Exception:
        return sv.retrieval_only(acc, cands, extra_warning=sv.SCORING_FAILED)


def log_batch(resp: DataFrame, requests: DataFrame, out_dir: str, batch_id: int,
              created_at) -> None:
    """Write responses first, then the request log and the ranked-item log."""
    acc = sv.accepted_requests(requests)
    write_batch(resp, f"{out_dir}/responses", batch_id)
    stored = read_responses(resp.sparkSession, out_dir).where(
        F.col("batch_id") == batch_id).drop("batch_id")
    write_batch(sv.request_log(stored, acc, created_at), f"{out_dir}/request_log", batch_id)
    write_batch(sv.ranked_log(stored, created_at), f"{out_dir}/ranked_log", batch_id)


def job_recommend(p: RatingPipeline, requests: DataFrame, out_dir: str, batch_id: int = 0,
                  model=None, features=None, fills=None) -> DataFrame:
    created_at = datetime.now(timezone.utc)
    resp = serve_batch(requests, p, model, features, fills)
    log_batch(resp, requests, out_dir, batch_id, created_at)
    return (read_responses(p.spark, out_dir)
            .where(F.col("batch_id") == batch_id).drop("batch_id"))


def recommend_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-k lists from stored candidates for every accepted request, logged."""
    p = RatingPipeline(spark, data_dir)
    requests = read_table(spark, data_dir, "rec_requests")
    return job_recommend(p, requests, new_output_dir(spark, "serving"))


def recommend_ranked_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-k lists re-scored by the stored logistic ranker (loaded back from storage)."""
    p = RatingPipeline(spark, data_dir)
    out_dir = new_output_dir(spark, "ranked-serving")
    rk.save_model(p.logistic, f"{out_dir}/model")
    model = rk.load_model(f"{out_dir}/model")
    requests = read_table(spark, data_dir, "rec_requests")
    return job_recommend(p, requests, out_dir, model=model, features=rk.model_features(model),
                         fills=rk.model_fills(model))


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """A top-10 retrieval list for every train user, flattened to one row per item."""
    p = RatingPipeline(spark, data_dir)
    users = p.history.select("user_id").distinct()
    requests = users.select(F.col("user_id").cast("string").alias("request_id"), "user_id",
                            F.lit(10).cast("int").alias("k"))
    resp = serve_batch(requests, p)
    return resp.select("user_id", "fallback_used", F.inline("items")).select(
        "user_id", "rank", "item_id", "score", "fallback_used",
        F.col("explanation.source").alias("source"))


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled ranker features for every candidate of every accepted request."""
    p = RatingPipeline(spark, data_dir)
    acc = sv.accepted_requests(read_table(spark, data_dir, "rec_requests"))
    cands = sv.request_candidates(acc, p.itemknn_candidates, p.pool,
                                  p.history.select("user_id", "item_id"))
    feats = sv.request_features(cands, p.user_features, p.item_features, p.ranker_features,
                                p.fills)
    return feats.select("request_id", "user_id", "item_id", *p.ranker_features)


def serving_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, served items and empty lists per scoring mode and fallback use, with
    the number of rejected request ids."""
    resp = recommend_batch(spark, data_dir)
    requests = read_table(spark, data_dir, "rec_requests")
    rejected = (requests.select("request_id").distinct()
                .join(resp.select("request_id"), "request_id", "left_anti").count())
    summary = (resp.groupBy("scoring_mode", "fallback_used")
               .agg(F.count(F.lit(1)).alias("requests"),
                    F.sum(F.size("items")).cast("long").alias("served_items"),
                    F.count_if(F.size("items") == 0).alias("empty_lists"))
               .withColumn("mean_items", F.col("served_items") / F.col("requests")))
    return summary.select("scoring_mode", "fallback_used", "requests", "served_items",
                          "empty_lists", "mean_items",
                          F.lit(int(rejected)).cast("long").alias("rejected_requests"))


def request_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged request rows for the request ids that feedback events refer to."""
    p = RatingPipeline(spark, data_dir)
    out_dir = new_output_dir(spark, "serving")
    job_recommend(p, read_table(spark, data_dir, "rec_requests"), out_dir)
    log = spark.read.parquet(f"{out_dir}/request_log").drop("batch_id")
    ids = (read_table(spark, data_dir, "feedback_events").select("request_id")
           .where(F.col("request_id").isNotNull()).distinct())
    return log.join(ids, "request_id", "left_semi")


def earlier_ids(spark: SparkSession, path: str, id_col: str, batch_id: int) -> DataFrame | None:
    """Ids (strings) that batches before ``batch_id`` stored at ``path``; None if there is no such table."""
    if not path_exists(spark, path):
        return None
    ids = spark.read.schema(f"{id_col} string, batch_id int").parquet(path)
    return ids.where(F.col("batch_id") < F.lit(int(batch_id))).select(id_col)


def ingest_events(events: DataFrame, out_dir: str, batch_id: int = 0) -> None:
    """Validate one batch of events (with ``_arrival``) and store the accepted ones in the
    feedback log, the rejected ones with their reason, and every id that arrived.

    An id that came in an earlier batch is a duplicate, whether it was accepted there or
    not. A batch that runs again replaces its own rows."""
    ids_path = f"{out_dir}/feedback_ids"
    known = earlier_ids(events.sparkSession, ids_path, "feedback_id", batch_id)
    validated = fb.validate_events(events, known)
    write_batch(fb.accepted(validated), f"{out_dir}/feedback_log", batch_id)
    write_batch(fb.rejected(validated), f"{out_dir}/feedback_rejected", batch_id)
    write_batch(events.select("feedback_id").distinct(), ids_path, batch_id)


def read_feedback(spark: SparkSession, out_dir: str) -> DataFrame:
    """The feedback log with its ``batch_id``; no rows if no event was accepted so far."""
    return spark.read.schema(f"{fb.LOG_SCHEMA}, batch_id int").parquet(f"{out_dir}/feedback_log")


def ingest_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted feedback events in a fresh feedback log."""
    out_dir = new_output_dir(spark, "feedback")
    ingest_events(fb.with_arrival(read_table(spark, data_dir, "feedback_events")), out_dir)
    return read_feedback(spark, out_dir).drop("batch_id")


def accepted_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    events = fb.with_arrival(read_table(spark, data_dir, "feedback_events"))
    return fb.accepted(fb.validate_events(events))


def feedback_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected feedback events per day and reason."""
    events = fb.with_arrival(read_table(spark, data_dir, "feedback_events"))
    return fb.rejection_summary(fb.validate_events(events))


def feedback_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.daily_summary(accepted_feedback(spark, data_dir))


def feedback_by_rank_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted feedback attributed to served items, per served rank."""
    p = RatingPipeline(spark, data_dir)
    out_dir = new_output_dir(spark, "serving")
    job_recommend(p, read_table(spark, data_dir, "rec_requests"), out_dir)
    served = spark.read.parquet(f"{out_dir}/ranked_log")
    return fb.feedback_by_rank(served, accepted_feedback(spark, data_dir))
