import time

from pyspark.sql import functions as F

from tandemrec.operators import retrieval as ret
from tandemrec.plans.offline import RatingPipeline
from tandemrec.session import SHUFFLE_CLEANUP


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {n for n in names if n.startswith("shuffle_")}


def test_stored_stages_leave_no_shuffle_files(spark, tmp_path):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP, None)
    p = RatingPipeline(spark, "", stage_dir=str(tmp_path))
    assert p.stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts").count() == 7
    p.stored(spark.range(1000).repartition(3, "id"), "dealt")
    until = time.time() + 10  # files are deleted in the background
    written_by_count = 1  # the count above is no stage and may keep its one shuffle
    while len({n.split("_")[1] for n in shuffle_files(spark) - before}) > written_by_count and time.time() < until:
        time.sleep(0.1)
    assert len({n.split("_")[1] for n in shuffle_files(spark) - before}) <= written_by_count
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting


def test_stored_scores_take_little_room_and_come_back_the_same(spark, data_root, tmp_path):
    p = RatingPipeline(spark, f"{data_root}/sf0.001", stage_dir=str(tmp_path))
    found = p.itemknn().where(F.col("retrieval_model") == ret.ITEMKNN_MODEL).select("user_id", "item_id", "retrieval_score", "rank")
    assert found.schema["retrieval_score"].dataType.simpleString() == "double"
    assert spark.read.parquet(f"{tmp_path}/itemknn_scores_sum").schema["retrieval_score"].dataType.simpleString() == "decimal(18,9)"
    expected = ret.itemknn_scores(p.history, p.similarity, top_k=p.top_k).select(*found.columns)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect())) and found.count() > 0
