import math
import os

import duckdb
import pytest

from tandemrec.plans import impressions, offline
from tandemrec.plans.reference_sql import QUERIES

QUERY_FUNCTIONS = {
    "split_summary": offline.split_summary,
    "user_features": offline.user_features,
    "build_features": offline.build_features,
    "popularity_pool": offline.popularity_pool,
    "genre_features": offline.genre_features,
    "user_item_history": offline.user_item_history,
    "item_similarity": offline.item_similarity,
    "valid_ground_truth": offline.valid_ground_truth,
    "news_catalog": impressions.news_catalog,
    "merge_candidates": offline.merge_candidates,
    "candidate_summary": offline.candidate_summary,
    "candidate_positive_hits": offline.candidate_positive_hits,
    "evaluate_retrieval": offline.evaluate_retrieval,
    "evaluate_retrieval_test": offline.evaluate_retrieval_test,
    "compare_itemknn_aggregations": offline.compare_itemknn_aggregations,
    "best_retrieval_model": offline.best_retrieval_model,
    "popular_for_requests": offline.popular_for_requests,
    "ranking_set_unsampled": offline.ranking_set_unsampled,
    "build_ranking_datasets": offline.build_ranking_datasets,
}
TABLES = ["ratings", "movies", "tags", "links", "news_train", "news_valid", "rec_requests"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def canon(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    expected = con.execute(QUERIES[name]).fetchall()
    df = QUERY_FUNCTIONS[name](spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    assert canon(got) == canon(expected)
