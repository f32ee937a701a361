import pytest
from tandemrec.plans import offline, serving, streams
from tandemrec.plans.impressions import validate_impression_inputs


@pytest.mark.parametrize("name, query", [("feedback_events", streams.ingest_feedback_stream),
                                         ("behaviors_train", streams.prepare_impressions_stream)])
def test_streams_read_a_table_stored_as_a_folder(spark, data_root, tmp_path, name, query):
    source = f"{data_root}/sf0.001"
    spark.read.parquet(f"{source}/{name}.parquet").coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    assert query(spark, str(tmp_path)).count() == query(spark, source).count() > 0


def test_forced_rerun_keeps_tables_whole(spark, data_root, tmp_path):
    steps, out = offline.OFFLINE_STEPS[1:3], str(tmp_path / "out")
    counts = []
    for skip in (True, False):
        report = offline.run_steps(spark, f"{data_root}/sf0.001", out, skip_existing=skip, steps=steps)
        assert [r["status"] for r in report] == ["succeeded"] * 2
        counts.append([spark.read.parquet(f"{out}/{t}").count() for t in ("interactions", "item_features")])
    assert counts[0] == counts[1] and min(counts[0]) > 0


def test_batch_without_accepted_requests_gives_no_rows(spark, data_root, tmp_path):
    p = offline.RatingPipeline(spark, f"{data_root}/sf0.001")
    requests = spark.createDataFrame([("r1", None, 5, None)], "request_id string, user_id long, k int, requested_at timestamp")
    assert serving.job_recommend(p, requests, str(tmp_path)).collect() == []
