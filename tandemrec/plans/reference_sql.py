"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each constant computes the same rows as the query of the same name, over the
raw tables registered as views under their table names. The tests run both
and compare them. The split is written here with a global ``row_number``,
which is the plain statement of what the bucketed Spark split computes.
"""

# Labelled ratings with their global position and part.
_SPLIT = """
WITH r AS (
  SELECT userId, movieId,
         CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating, "timestamp"
  FROM ratings),
l AS (
  SELECT userId, movieId, rating, "timestamp",
         CASE WHEN rating >= 4.0 THEN 1 ELSE 0 END AS label,
         userId AS user_id, movieId AS item_id
  FROM r),
n AS (SELECT count(*) AS n FROM l),
o AS (
  SELECT l.*, row_number() OVER (ORDER BY "timestamp", user_id, item_id,
                                          rating NULLS FIRST) - 1 AS pos
  FROM l),
cuts AS (
  SELECT CAST(floor(CAST(n AS DOUBLE) * CAST(0.8 AS DOUBLE)) AS BIGINT) AS c1,
         CAST(floor(CAST(n AS DOUBLE) * CAST(0.8 AS DOUBLE)) AS BIGINT)
           + CAST(floor(CAST(n AS DOUBLE) * CAST(0.1 AS DOUBLE)) AS BIGINT) AS c2
  FROM n),
s AS (
  SELECT o.*, CASE WHEN pos < c1 THEN 'train' WHEN pos < c2 THEN 'valid' ELSE 'test' END AS split
  FROM o, cuts),
train AS (SELECT * FROM s WHERE split = 'train')
"""

SPLIT_SUMMARY_SQL = _SPLIT + """
SELECT split, count(*) AS "rows", avg(CAST(label AS DOUBLE)) AS positive_ratio,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM s GROUP BY split
UNION ALL
SELECT 'all', count(*), avg(CAST(label AS DOUBLE)), min("timestamp"), max("timestamp") FROM s
"""

USER_FEATURES_SQL = _SPLIT + """
SELECT user_id,
       count(rating) AS user_rating_count,
       avg(rating) AS user_mean_rating,
       min(rating) AS user_min_rating,
       max(rating) AS user_max_rating,
       coalesce(stddev_samp(rating), 0.0) AS user_std_rating,
       sum(label) AS user_positive_count,
       min("timestamp") AS user_first_interaction_ts,
       max("timestamp") AS user_last_interaction_ts,
       CASE WHEN count(rating) = 0 THEN NULL
            ELSE CAST(sum(label) AS DOUBLE) / count(rating) END AS user_positive_ratio,
       max("timestamp") - min("timestamp") AS user_activity_span,
       (max("timestamp") - min("timestamp")) / 86400.0 AS user_active_days_approx
FROM train GROUP BY user_id
"""

_ITEM_FEATURES = _SPLIT + """,
stats AS (
  SELECT item_id,
         count(rating) AS item_rating_count,
         avg(rating) AS item_mean_rating,
         min(rating) AS item_min_rating,
         max(rating) AS item_max_rating,
         coalesce(stddev_samp(rating), 0.0) AS item_std_rating,
         sum(label) AS item_positive_count,
         min("timestamp") AS item_first_interaction_ts,
         max("timestamp") AS item_last_interaction_ts,
         CASE WHEN count(rating) = 0 THEN NULL
              ELSE CAST(sum(label) AS DOUBLE) / count(rating) END AS item_positive_ratio
  FROM train GROUP BY item_id),
item_features AS (
  SELECT st.*,
         CAST(rank() OVER (ORDER BY item_rating_count DESC) AS INTEGER) AS item_popularity_rank,
         CASE WHEN m.genres IS NULL OR m.genres = '' THEN '(no genres listed)'
              ELSE m.genres END AS item_genres,
         CAST(CASE WHEN m.genres IS NULL OR m.genres = '' OR m.genres = '(no genres listed)'
                   THEN 0 ELSE len(string_split(m.genres, '|')) END AS INTEGER) AS item_genre_count
  FROM stats st LEFT JOIN movies m ON st.item_id = m.movieId)
"""

BUILD_FEATURES_SQL = _ITEM_FEATURES + "SELECT * FROM item_features"

POPULARITY_POOL_SQL = _ITEM_FEATURES + """
SELECT item_id, item_positive_ratio AS retrieval_score,
       CAST(row_number() OVER (ORDER BY item_positive_ratio DESC NULLS LAST,
                                        item_rating_count DESC NULLS LAST,
                                        item_id ASC) AS INTEGER) AS popularity_rank,
       'popularity_v1' AS retrieval_model
FROM item_features
ORDER BY popularity_rank LIMIT 500
"""

GENRE_FEATURES_SQL = """
SELECT movieId, g.genre AS genre, 1 AS has_genre
FROM movies, LATERAL (SELECT unnest(CASE WHEN genres IS NULL THEN [NULL]
                                         ELSE string_split(genres, '|') END) AS genre) g
"""

USER_ITEM_HISTORY_SQL = _SPLIT + """
SELECT user_id, item_id, count(*) AS train_rows,
       count(*) FILTER (WHERE label = 1) AS positive_rows
FROM train GROUP BY user_id, item_id
"""

ITEM_SIMILARITY_SQL = _SPLIT + """,
w AS (SELECT user_id, item_id, CAST(count(*) AS DOUBLE) AS w
      FROM train WHERE label = 1 GROUP BY user_id, item_id),
norms AS (SELECT item_id, sum(w * w) AS n2 FROM w GROUP BY item_id),
dots AS (SELECT a.item_id AS i, b.item_id AS j, sum(a.w * b.w) AS dot
         FROM w a JOIN w b ON a.user_id = b.user_id AND a.item_id <> b.item_id
         GROUP BY a.item_id, b.item_id),
sims AS (SELECT i, j, round(dot / sqrt(ni.n2 * nj.n2), 9) AS similarity,
                dot / sqrt(ni.n2 * nj.n2) AS raw
         FROM dots JOIN norms ni ON ni.item_id = i JOIN norms nj ON nj.item_id = j),
ranked AS (SELECT i, j, similarity,
                  row_number() OVER (PARTITION BY i ORDER BY similarity DESC, j) AS rnk
           FROM sims WHERE raw > 0.0)
SELECT i AS item_id, j AS similar_item_id, similarity, CAST(rnk AS INTEGER) AS "rank",
       'itemknn_cosine_v1' AS model_name
FROM ranked WHERE rnk <= 100
"""

VALID_GROUND_TRUTH_SQL = _SPLIT + """
SELECT user_id, count(*) AS relevant_count, list_sort(list(item_id)) AS relevant_items
FROM (SELECT DISTINCT user_id, item_id FROM s WHERE split = 'valid' AND label = 1)
GROUP BY user_id
"""

ORPHAN_REPORT_SQL = """
WITH rel AS (
  SELECT 'ratings.movieId -> movies.movieId' AS relationship, movieId AS v FROM ratings
  UNION ALL SELECT 'tags.movieId -> movies.movieId', movieId FROM tags
  UNION ALL SELECT 'links.movieId -> movies.movieId', movieId FROM links),
marked AS (
  SELECT relationship, v,
         NOT EXISTS (SELECT 1 FROM movies m WHERE m.movieId IS NOT DISTINCT FROM rel.v) AS orphan
  FROM rel),
ranked AS (
  SELECT relationship, v, row_number() OVER (PARTITION BY relationship ORDER BY v) AS r
  FROM marked WHERE orphan)
SELECT m.relationship,
       count(*) FILTER (WHERE orphan) AS orphan_count,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE CAST(count(*) FILTER (WHERE orphan) AS DOUBLE) / count(*) END AS orphan_ratio,
       coalesce((SELECT list(v ORDER BY v) FROM ranked x
                 WHERE x.relationship = m.relationship AND x.r <= 5),
                CAST([] AS BIGINT[])) AS sample_orphans
FROM marked m GROUP BY m.relationship
"""

NEWS_CATALOG_SQL = """
WITH u AS (
  SELECT *, 0 AS priority FROM news_train
  UNION ALL SELECT *, 1 FROM news_valid),
best AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY priority) AS r FROM u)
SELECT item_id, category, subcategory, title, coalesce(abstract, '') AS abstract, url,
       coalesce(title_entities, '') AS title_entities,
       coalesce(abstract_entities, '') AS abstract_entities, 'mind' AS source
FROM best WHERE r = 1
"""

# Popularity and item-KNN candidate lists (without their run time) over the
# train part, then the merged and evaluated forms built on them.
_CANDIDATES = _ITEM_FEATURES + """,
pool AS (
  SELECT item_id, item_positive_ratio AS score,
         row_number() OVER (ORDER BY item_positive_ratio DESC NULLS LAST,
                                     item_rating_count DESC NULLS LAST, item_id) AS prank
  FROM item_features QUALIFY prank <= 500),
seen AS (SELECT DISTINCT user_id, item_id FROM train),
users AS (SELECT DISTINCT user_id FROM train),
pop AS (
  SELECT u.user_id, p.item_id, p.score AS retrieval_score,
         CAST(row_number() OVER (PARTITION BY u.user_id ORDER BY p.prank) AS INTEGER) AS "rank",
         'popularity_v1' AS retrieval_model
  FROM users u CROSS JOIN pool p
  WHERE NOT EXISTS (SELECT 1 FROM seen x WHERE x.user_id = u.user_id AND x.item_id = p.item_id)
  QUALIFY "rank" <= 50),
w AS (SELECT user_id, item_id, CAST(count(*) AS DOUBLE) AS w
      FROM train WHERE label = 1 GROUP BY user_id, item_id),
norms AS (SELECT item_id, sum(w * w) AS n2 FROM w GROUP BY item_id),
dots AS (SELECT a.item_id AS i, b.item_id AS j, sum(a.w * b.w) AS dot
         FROM w a JOIN w b ON a.user_id = b.user_id AND a.item_id <> b.item_id
         GROUP BY a.item_id, b.item_id),
sim AS (
  SELECT i AS item_id, j AS similar_item_id, round(dot / sqrt(ni.n2 * nj.n2), 9) AS similarity
  FROM dots JOIN norms ni ON ni.item_id = i JOIN norms nj ON nj.item_id = j
  WHERE dot / sqrt(ni.n2 * nj.n2) > 0.0
  QUALIFY row_number() OVER (PARTITION BY i ORDER BY similarity DESC, j) <= 100),
liked AS (SELECT DISTINCT user_id, item_id FROM train WHERE label = 1),
fan AS (SELECT l.user_id, s.similar_item_id AS item_id, s.similarity
        FROM liked l JOIN sim s ON s.item_id = l.item_id),
knn_sum AS (
  SELECT user_id, item_id, round(sum(similarity), 9) AS retrieval_score FROM fan
  WHERE NOT EXISTS (SELECT 1 FROM seen x WHERE x.user_id = fan.user_id AND x.item_id = fan.item_id)
  GROUP BY user_id, item_id),
knn_max AS (
  SELECT user_id, item_id, round(max(similarity), 9) AS retrieval_score FROM fan
  WHERE NOT EXISTS (SELECT 1 FROM seen x WHERE x.user_id = fan.user_id AND x.item_id = fan.item_id)
  GROUP BY user_id, item_id),
top_sum AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY retrieval_score DESC, item_id)
                 AS INTEGER) AS "rank"
  FROM knn_sum QUALIFY "rank" <= 50),
top_max AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY retrieval_score DESC, item_id)
                 AS INTEGER) AS "rank"
  FROM knn_max QUALIFY "rank" <= 50),
knn AS (
  SELECT user_id, item_id, retrieval_score, "rank", 'itemknn_cosine_v1' AS retrieval_model
  FROM top_sum
  UNION ALL
  SELECT user_id, item_id, retrieval_score, "rank", 'fallback_popularity' FROM pop
  WHERE user_id NOT IN (SELECT user_id FROM top_sum)),
knn_max_all AS (
  SELECT user_id, item_id, retrieval_score, "rank", 'itemknn_cosine_v1' AS retrieval_model
  FROM top_max
  UNION ALL
  SELECT user_id, item_id, retrieval_score, "rank", 'fallback_popularity' FROM pop
  WHERE user_id NOT IN (SELECT user_id FROM top_max))
"""

MERGE_CANDIDATES_SQL = _CANDIDATES + """,
u AS (SELECT *, 'popularity_v1' AS src FROM pop
      UNION ALL SELECT *, 'itemknn_cosine_v1' FROM knn)
SELECT user_id, item_id, max(retrieval_score) AS max_retrieval_score,
       CAST(min("rank") AS INTEGER) AS min_rank,
       CAST(count(DISTINCT src) AS INTEGER) AS retrieval_model_count,
       CAST(max(CASE WHEN src = 'popularity_v1' THEN 1 ELSE 0 END) AS INTEGER) AS came_from_popularity,
       CAST(max(CASE WHEN src = 'itemknn_cosine_v1' THEN 1 ELSE 0 END) AS INTEGER) AS came_from_itemknn
FROM u GROUP BY user_id, item_id
"""

CANDIDATE_SUMMARY_SQL = _CANDIDATES + """,
c AS (SELECT 'popularity' AS model_name, * FROM pop
      UNION ALL SELECT 'itemknn_cosine', * FROM knn)
SELECT model_name, count(*) AS "rows", count(DISTINCT user_id) AS users,
       count(DISTINCT item_id) AS items,
       CASE WHEN count(DISTINCT user_id) = 0 THEN 0.0
            ELSE count(*) / count(DISTINCT user_id) END AS mean_candidates_per_user,
       count(DISTINCT CASE WHEN retrieval_model = 'fallback_popularity' THEN user_id END)
         AS fallback_users
FROM c GROUP BY model_name
"""

CANDIDATE_POSITIVE_HITS_SQL = _CANDIDATES + """,
vpos AS (SELECT DISTINCT user_id, item_id FROM s WHERE split = 'valid' AND label = 1),
tpos AS (SELECT DISTINCT user_id, item_id FROM s WHERE split = 'test' AND label = 1),
c AS (SELECT 'popularity' AS model_name, * FROM pop
      UNION ALL SELECT 'itemknn_cosine', * FROM knn)
SELECT model_name, count(*) AS "rows",
       count(v.user_id) AS valid_hits, count(t.user_id) AS test_hits,
       count(*) FILTER (WHERE retrieval_model = 'fallback_popularity') AS fallback_rows
FROM c LEFT JOIN vpos v USING (user_id, item_id) LEFT JOIN tpos t USING (user_id, item_id)
GROUP BY model_name
"""


def _evaluation(models: str, part: str) -> str:
    """Retrieval metrics at k 10 and 50 of the candidate tables in ``models`` (a SQL
    union with a model_name column) against positives of ``part``."""
    return _CANDIDATES + f""",
c AS ({models}),
rel AS (SELECT DISTINCT user_id, item_id FROM s WHERE split = '{part}' AND label = 1),
nrel AS (SELECT user_id, count(*) AS n_rel FROM rel GROUP BY user_id),
ks AS (SELECT unnest([10, 50]) AS k),
names AS (SELECT DISTINCT model_name FROM c),
pos AS (
  SELECT c.model_name, c.user_id, c.item_id, c."rank",
         row_number() OVER (PARTITION BY c.model_name, c.user_id ORDER BY c."rank", c.item_id) AS pos,
         CASE WHEN r.user_id IS NULL THEN 0 ELSE 1 END AS hit
  FROM c LEFT JOIN rel r USING (user_id, item_id)),
cum AS (SELECT *, sum(hit) OVER (PARTITION BY model_name, user_id ORDER BY pos
                                 ROWS UNBOUNDED PRECEDING) AS cum FROM pos),
per_user AS (
  SELECT model_name, k, user_id, sum(hit) AS hits, sum(hit * cum / pos) AS ap_sum,
         sum(hit / log2(pos + 1)) AS dcg
  FROM cum, ks WHERE pos <= k GROUP BY model_name, k, user_id),
scored AS (
  SELECT p.model_name, p.k, n.n_rel, p.hits / p.k AS precision, p.hits / n.n_rel AS recall,
         p.ap_sum / least(n.n_rel, p.k) AS ap,
         p.dcg / list_sum(list_transform(range(1, least(n.n_rel, p.k) + 1),
                                         lambda i: 1.0 / log2(i + 1))) AS ndcg
  FROM per_user p JOIN nrel n USING (user_id)),
means AS (
  SELECT model_name, k, avg(precision) AS precision, avg(recall) AS recall, avg(ap) AS map,
         avg(ndcg) AS ndcg, count(*) AS users_evaluated,
         avg(CAST(n_rel AS DOUBLE)) AS avg_rel
  FROM scored GROUP BY model_name, k),
best AS (SELECT model_name, item_id, min("rank") AS r FROM c GROUP BY model_name, item_id),
cov AS (SELECT model_name, k, count(*) AS covered FROM best, ks WHERE r <= k
        GROUP BY model_name, k),
recu AS (SELECT model_name, count(DISTINCT user_id) AS n FROM c GROUP BY model_name),
total AS (SELECT count(DISTINCT item_id) AS t FROM item_features)
SELECT nm.model_name, CAST(ks.k AS INTEGER) AS k,
       coalesce(m.precision, 0.0) AS precision, coalesce(m.recall, 0.0) AS recall,
       coalesce(m.map, 0.0) AS map, coalesce(m.ndcg, 0.0) AS ndcg,
       CASE WHEN total.t = 0 THEN 0.0 ELSE coalesce(cov.covered, 0) / total.t END AS coverage,
       coalesce(m.users_evaluated, 0) AS users_evaluated,
       coalesce(recu.n, 0) AS users_with_recommendations,
       (SELECT count(*) FROM nrel) AS users_with_ground_truth,
       coalesce(m.avg_rel, 0.0) AS avg_relevant_items_per_user
FROM names nm CROSS JOIN ks CROSS JOIN total
LEFT JOIN means m ON m.model_name = nm.model_name AND m.k = ks.k
LEFT JOIN cov ON cov.model_name = nm.model_name AND cov.k = ks.k
LEFT JOIN recu ON recu.model_name = nm.model_name
"""


_RETRIEVERS = ("SELECT 'popularity' AS model_name, * FROM pop "
               "UNION ALL SELECT 'itemknn_cosine', * FROM knn")

EVALUATE_RETRIEVAL_SQL = _evaluation(_RETRIEVERS, "valid")
EVALUATE_RETRIEVAL_TEST_SQL = _evaluation(_RETRIEVERS, "test")
COMPARE_ITEMKNN_AGGREGATIONS_SQL = _evaluation(
    "SELECT 'itemknn_sum' AS model_name, * FROM knn "
    "UNION ALL SELECT 'itemknn_max', * FROM knn_max_all", "valid")

BEST_RETRIEVAL_MODEL_SQL = """
WITH ev AS (""" + EVALUATE_RETRIEVAL_SQL + """),
long AS (SELECT 'ndcg' AS metric, model_name, ndcg AS value FROM ev WHERE k = 10
         UNION ALL SELECT 'map', model_name, map FROM ev WHERE k = 10)
SELECT metric, model_name, value FROM long
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY value DESC, model_name) = 1
"""

POPULAR_FOR_REQUESTS_SQL = _CANDIDATES + """,
req AS (SELECT DISTINCT user_id FROM rec_requests WHERE user_id IS NOT NULL)
SELECT r.user_id, p.item_id, p.score AS retrieval_score,
       CAST(row_number() OVER (PARTITION BY r.user_id ORDER BY p.prank) AS INTEGER) AS "rank",
       'popularity_v1' AS retrieval_model
FROM req r CROSS JOIN pool p
WHERE NOT EXISTS (SELECT 1 FROM seen x WHERE x.user_id = r.user_id AND x.item_id = p.item_id)
QUALIFY "rank" <= 50
"""

# Merged candidates labelled by valid-part positives, with user and item features.
_RANKING_BASE = _CANDIDATES + """,
u AS (SELECT *, 'popularity_v1' AS src FROM pop
      UNION ALL SELECT *, 'itemknn_cosine_v1' FROM knn),
merged AS (
  SELECT user_id, item_id, max(retrieval_score) AS max_retrieval_score,
         CAST(min("rank") AS INTEGER) AS min_rank,
         CAST(count(DISTINCT src) AS INTEGER) AS retrieval_model_count,
         CAST(max(CASE WHEN src = 'popularity_v1' THEN 1 ELSE 0 END) AS INTEGER)
           AS came_from_popularity,
         CAST(max(CASE WHEN src = 'itemknn_cosine_v1' THEN 1 ELSE 0 END) AS INTEGER)
           AS came_from_itemknn
  FROM u GROUP BY user_id, item_id),
later AS (SELECT DISTINCT user_id, item_id FROM s WHERE split = 'valid' AND label = 1),
labelled AS (
  SELECT m.*, CAST(CASE WHEN l.user_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS target
  FROM merged m LEFT JOIN later l USING (user_id, item_id)),
uf AS (
  SELECT user_id,
         count(rating) AS user_rating_count, avg(rating) AS user_mean_rating,
         min(rating) AS user_min_rating, max(rating) AS user_max_rating,
         coalesce(stddev_samp(rating), 0.0) AS user_std_rating,
         sum(label) AS user_positive_count,
         min("timestamp") AS user_first_interaction_ts,
         max("timestamp") AS user_last_interaction_ts,
         CASE WHEN count(rating) = 0 THEN NULL
              ELSE CAST(sum(label) AS DOUBLE) / count(rating) END AS user_positive_ratio,
         max("timestamp") - min("timestamp") AS user_activity_span,
         (max("timestamp") - min("timestamp")) / 86400.0 AS user_active_days_approx
  FROM train GROUP BY user_id)
"""

RANKING_SET_UNSAMPLED_SQL = _RANKING_BASE + """
SELECT k.*, uf.* EXCLUDE (user_id), itf.* EXCLUDE (item_id)
FROM labelled k LEFT JOIN uf USING (user_id) LEFT JOIN item_features itf USING (item_id)
"""

# All positives plus the negatives with the smallest MD5 of '42:user_id:item_id'.
BUILD_RANKING_DATASETS_SQL = _RANKING_BASE + """,
keyed AS (
  SELECT *, row_number() OVER (
           PARTITION BY target
           ORDER BY md5(concat_ws(':', '42', CAST(user_id AS VARCHAR),
                                  CAST(item_id AS VARCHAR)))) AS rn
  FROM labelled),
wanted AS (
  SELECT CASE WHEN count(*) FILTER (WHERE target = 1) > 0
              THEN least(count(*) FILTER (WHERE target = 0), 5 * count(*) FILTER (WHERE target = 1))
              ELSE least(100, count(*) FILTER (WHERE target = 0)) END AS n
  FROM labelled),
kept AS (SELECT * EXCLUDE (rn) FROM keyed WHERE target = 1 OR rn <= (SELECT n FROM wanted))
SELECT k.*, uf.* EXCLUDE (user_id), itf.* EXCLUDE (item_id)
FROM kept k LEFT JOIN uf USING (user_id) LEFT JOIN item_features itf USING (item_id)
"""

# Names of the queries above, as registered.
QUERIES = {
    "split_summary": SPLIT_SUMMARY_SQL,
    "user_features": USER_FEATURES_SQL,
    "build_features": BUILD_FEATURES_SQL,
    "popularity_pool": POPULARITY_POOL_SQL,
    "genre_features": GENRE_FEATURES_SQL,
    "user_item_history": USER_ITEM_HISTORY_SQL,
    "item_similarity": ITEM_SIMILARITY_SQL,
    "valid_ground_truth": VALID_GROUND_TRUTH_SQL,
    "news_catalog": NEWS_CATALOG_SQL,
    "merge_candidates": MERGE_CANDIDATES_SQL,
    "candidate_summary": CANDIDATE_SUMMARY_SQL,
    "candidate_positive_hits": CANDIDATE_POSITIVE_HITS_SQL,
    "evaluate_retrieval": EVALUATE_RETRIEVAL_SQL,
    "evaluate_retrieval_test": EVALUATE_RETRIEVAL_TEST_SQL,
    "compare_itemknn_aggregations": COMPARE_ITEMKNN_AGGREGATIONS_SQL,
    "best_retrieval_model": BEST_RETRIEVAL_MODEL_SQL,
    "popular_for_requests": POPULAR_FOR_REQUESTS_SQL,
    "ranking_set_unsampled": RANKING_SET_UNSAMPLED_SQL,
    "build_ranking_datasets": BUILD_RANKING_DATASETS_SQL,
}
