def setup(spark):
    pool = spark.createDataFrame([(1000 + i, 1.0 - i / 1000, i + 1) for i in range(500)],
                                 "item_id long, retrieval_score double, popularity_rank int")
    cands = spark.createDataFrame([(1, 7, 0.3, 1), (1, 8, 0.9, 2), (1, 9, 0.9, 3)],
                                  "user_id long, item_id long, retrieval_score double, rank int")
    seen = spark.createDataFrame([(1, 1000)], "user_id long, item_id long")
    return pool, cands, seen


def test_batch_serving_laws_on_tables(spark, data_root):
    import os

    from tandemrec.plans import serving
    from tandemrec.plans.offline import RatingPipeline

    data_dir = os.path.join(data_root, "sf0.001")
    resp = serving.recommend_batch(spark, data_dir)
    req = {r.request_id: r.k for r in spark.read.parquet(f"{data_dir}/rec_requests.parquet")
           .collect()}
    seen = {(r.user_id, r.item_id) for r in
            RatingPipeline(spark, data_dir).history.select("user_id", "item_id").collect()}
    for r in resp.collect():
        items = [i.item_id for i in r["items"]]
        k = req[r.request_id] if req[r.request_id] is not None else 10
        assert len(items) == len(set(items)) <= min(k, 50)
        assert [i.rank for i in r["items"]] == list(range(1, len(items) + 1))
        assert not any((r.user_id, i) in seen for i in items)
