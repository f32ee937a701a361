import datetime as dt

from pyspark.sql import functions as F
from tandemrec.plans.serving import ingest_events, read_feedback

COLS = ("feedback_id string, request_id string, user_id long, item_id long, event_type string, "
        "event_value double, metadata string, created_at timestamp, n long")
T0 = dt.datetime(2025, 1, 1, 23, 30)


def events(spark, data):
    df = spark.createDataFrame(data, COLS)
    return df.withColumn("_arrival", F.struct(F.lit("f").alias("f"), F.col("n").alias("r"))).drop("n")


def test_ids_of_rejected_events_are_taken_and_reruns_add_nothing(spark, tmp_path):
    # made-up events for the test: "a" first arrives without a user, then complete
    out = str(tmp_path)
    ingest_events(events(spark, [("a", None, None, 2, "click", None, None, T0, 0)]), out, 0)
    assert read_feedback(spark, out).count() == 0
    later = events(spark, [("a", None, 1, 2, "click", None, None, T0, 0), ("b", None, 1, 2, "click", None, None, T0, 1)])
    for _ in range(2):
        ingest_events(later, out, 1)
    assert [(r.feedback_id, r.batch_id) for r in read_feedback(spark, out).collect()] == [("b", 1)]
    rejected = spark.read.parquet(f"{out}/feedback_rejected").select("feedback_id", "reason").collect()
    assert sorted(map(tuple, rejected)) == [("a", "duplicate_feedback_id"), ("a", "missing_user_id")]
