"""Streaming jobs over the raw tables of a folder, each table read as a file stream.
A table may be one file or a folder of part files.

Every call takes a fresh output and checkpoint folder under the shared work
folder and runs until all files present are processed (``availableNow``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tandemrec.plans.offline import RatingPipeline, new_output_dir
from tandemrec.sources.tables import table_path
from tandemrec.streaming import jobs


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_output_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def _files(data_dir: str, name: str) -> str:
    """The table's path as a pattern: a stream accepts a plain path for folders only, and a
    pattern for single files too."""
    return table_path(data_dir, f"{{{name}}}")


def prepare_impressions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "impressions-stream")
    return jobs.stream_impressions(spark, _files(data_dir, "behaviors_train"), out, ckpt)


def impression_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries of both impression logs."""
    out, ckpt = _dirs(spark, "impression-summary-stream")
    logs = [_files(data_dir, name) for name in ("behaviors_train", "behaviors_valid")]
    return jobs.stream_impression_summaries(spark, logs, out, ckpt)


def ingest_feedback_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "feedback-stream")
    return jobs.stream_feedback(spark, _files(data_dir, "feedback_events"), out, ckpt)


def feedback_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "feedback-summary-stream")
    return jobs.stream_feedback(spark, _files(data_dir, "feedback_events"), out, ckpt,
                                summarise=True)


def recommend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "serving-stream")
    return jobs.stream_requests(spark, _files(data_dir, "rec_requests"), out, ckpt,
                                RatingPipeline(spark, data_dir))
