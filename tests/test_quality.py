from tandemrec.operators import evaluation as ev
from tandemrec.operators import training_set as ts


def test_ranking_summary_flags_a_small_training_set(spark):
    rows = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, 0)], "user_id long, target int")
    found = {r.set_name: r for r in ts.ranking_summary({"train": rows, "validation": rows}).collect()}
    assert (found["train"].rows, found["train"].positives, found["train"].positive_ratio) == (4, 1, 0.25)
    assert found["train"].small and not found["validation"].small


def test_ranker_metrics_leave_out_users_without_positives(spark):
    scored = spark.createDataFrame([(1, 10, 1, 0), (1, 11, 2, 1), (2, 10, 1, 0)],
                                   "user_id long, item_id long, model_rank int, target int")
    row = ev.ranker_metrics(scored, k_values=(2,), model_name="m").first()
    assert (row.model_name, row.precision, row.recall, row.map) == ("m", 0.5, 1.0, 0.5)
