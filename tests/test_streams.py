import datetime as dt
from tandemrec.sources.schemas import BEHAVIORS
from tandemrec.streaming import jobs

T0 = dt.datetime(2025, 1, 1, 12, 0)


def write_file(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
        str(folder / "staging" / name))
    part = next((folder / "staging" / name).glob("part-*.parquet"))
    target = folder / "in" / f"{name}.parquet"
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(part.read_bytes())


def test_impression_stream_restart_adds_no_rows(spark, tmp_path):
    logs1 = [(1, "U1", "11/13/2024 1:02:03 PM", None, "N1-1 N2-0")]
    logs2 = [(2, "U2", "2024-11-14T08:00:00", "N1", "N3-1 bad")]
    write_file(spark, logs1, BEHAVIORS, tmp_path, "b1")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    assert jobs.stream_impressions(spark, str(tmp_path / "in"), out, ckpt).count() == 2
    write_file(spark, logs2, BEHAVIORS, tmp_path, "b2")
    jobs.stream_impressions(spark, str(tmp_path / "in"), out, ckpt)
    got = jobs.stream_impressions(spark, str(tmp_path / "in"), out, ckpt)
    assert sorted((r.impression_id, r.item_id, r.label) for r in got.collect()) == [
        (1, "N1", 1), (1, "N2", 0), (2, "N3", 1)]
