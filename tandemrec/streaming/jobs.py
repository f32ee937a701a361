"""Structured Streaming forms of the impression, feedback and serving jobs.

Each job reads new files of a folder as a stream (declared schema, glob filter)
and keeps its progress in a checkpoint folder, so a stopped job resumes where
it stopped. Conversion of impression logs is stateless and uses the exactly-once
file sink. Feedback ingestion and serving need "earlier arrival" and "already
served" checks across batches; they run in ``foreachBatch``, write every table
into the batch's own ``batch_id`` partition with dynamic overwrite, and compare
only against partitions of earlier batches. A replayed batch therefore
rewrites the same rows instead of adding them twice.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandemrec.operators import feedback as fb
from tandemrec.operators import impressions as imp
from tandemrec.plans.serving import (earlier_ids, ingest_events, log_batch, read_feedback, read_responses,
                                     serve_batch, write_batch)
from tandemrec.session import path_exists
from tandemrec.sources.schemas import BEHAVIORS, FEEDBACK_EVENTS, REQUESTS


def _source(spark: SparkSession, source_dir: str, schema, file_glob: str,
            max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()
    return query


def stream_impressions(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
                       ) -> DataFrame:
    """Convert impression-log files as they arrive into click interactions, appended
    to ``out_dir`` through the exactly-once file sink."""
    logs = _source(spark, source_dir, BEHAVIORS, file_glob, max_files_per_trigger)
    writer = (imp.impression_interactions(logs).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_dir).outputMode("append")
              .option("path", out_dir))
    _run(writer)
    return spark.read.parquet(out_dir)


def stream_impression_summaries(spark: SparkSession, source_dirs: list[str], out_dir: str, checkpoint_dir: str,
                                file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
                                ) -> DataFrame:
    """Summarise the rows of several impression logs as their files arrive, appended to
    ``out_dir`` through the exactly-once file sink."""
    logs = [_source(spark, d, BEHAVIORS, file_glob, max_files_per_trigger) for d in source_dirs]
    summaries = imp.impression_summary(reduce(DataFrame.unionByName, logs))
    _run(summaries.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
         .outputMode("append").option("path", out_dir))
    return spark.read.schema(summaries.schema).parquet(out_dir)


def stream_feedback(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                    file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                    summarise: bool = False) -> DataFrame:
    """Validate feedback files as they arrive. Accepted and rejected events and the
    ids seen so far are written per batch; an id seen in an earlier batch, or
    earlier in the same batch, is a duplicate however late its event time. With
    ``summarise``, the daily counts of the days a batch touched are recomputed
    from the accepted log and replaced. Returns the accepted log."""
    events = _source(spark, source_dir, FEEDBACK_EVENTS, file_glob, max_files_per_trigger)
    events = events.select("*", F.col("_metadata.file_modification_time").alias("_time"),
                           F.col("_metadata.file_path").alias("_file"),
                           F.col("_metadata.row_index").alias("_row"))
    summary_path = f"{out_dir}/feedback_daily"

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_events(batch.withColumn("_arrival", F.struct("_time", "_file", "_row")).drop(
            "_time", "_file", "_row"), out_dir, batch_id)
        if summarise:
            log = read_feedback(batch.sparkSession, out_dir)
            days = (log.where(F.col("batch_id") == batch_id)
                    .select(fb.utc_day().alias("event_day")).distinct())
            touched = (log.where(F.col("batch_id") <= batch_id)
                       .withColumn("event_day", fb.utc_day())
                       .join(days, "event_day", "left_semi").drop("batch_id"))
            daily = fb.daily_summary(touched.drop("event_day"))
            (daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("event_day").parquet(summary_path))

    writer = (events.writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint_dir))
    _run(writer)
    if summarise:
        if not path_exists(spark, summary_path):
            return fb.daily_summary(spark.createDataFrame([], FEEDBACK_EVENTS)
                                    .withColumnRenamed("metadata", "metadata_json"))
        return spark.read.parquet(summary_path).select(
            F.col("event_day").cast("date"), "event_type", "events", "users", "items",
            "mean_event_value")
    return read_feedback(spark, out_dir).drop("batch_id")


def stream_requests(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                    pipeline, file_glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Serve request files as they arrive. A request id served in an earlier batch
    is dropped; each batch's responses are written before its logs. Returns all
    responses."""
    requests = _source(spark, source_dir, REQUESTS, file_glob, max_files_per_trigger)
    served_ids = f"{out_dir}/served_ids"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch
        earlier = earlier_ids(batch.sparkSession, served_ids, "request_id", batch_id)
        if earlier is not None:
            fresh = fresh.join(earlier, "request_id", "left_anti")
        fresh = fresh.dropDuplicates(["request_id"])
        resp = serve_batch(fresh, pipeline)
        log_batch(resp, fresh, out_dir, batch_id, datetime.now(timezone.utc))
        write_batch(fresh.select("request_id").distinct(), served_ids, batch_id)

    writer = (requests.writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint_dir))
    _run(writer)
    return read_responses(spark, out_dir).drop("batch_id")
