"""Declared schemas of the raw and stored tables."""

from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

MOVIES = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

TAGS = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

LINKS = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("imdbId", T.StringType()),
    T.StructField("tmdbId", T.LongType()),
])

BEHAVIORS = T.StructType([
    T.StructField("impression_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("history", T.StringType()),
    T.StructField("impressions", T.StringType()),
])

NEWS = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("item_id", "category", "subcategory", "title", "abstract", "url",
                 "title_entities", "abstract_entities")
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

FEEDBACK_EVENTS = T.StructType([
    T.StructField("feedback_id", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_value", T.DoubleType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

SCHEMAS = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "tags": TAGS,
    "links": LINKS,
    "behaviors_train": BEHAVIORS,
    "behaviors_valid": BEHAVIORS,
    "news_train": NEWS,
    "news_valid": NEWS,
    "rec_requests": REQUESTS,
    "feedback_events": FEEDBACK_EVENTS,
}

# Required columns of the raw rating tables, checked before any job runs.
REQUIRED_COLUMNS = {
    "ratings": ["userId", "movieId", "rating", "timestamp"],
    "movies": ["movieId", "title", "genres"],
    "tags": ["userId", "movieId", "tag", "timestamp"],
    "links": ["movieId", "imdbId", "tmdbId"],
}

BEHAVIOR_COLUMNS = [f.name for f in BEHAVIORS.fields]
NEWS_COLUMNS = [f.name for f in NEWS.fields]

CANDIDATE_COLUMNS = ["user_id", "item_id", "retrieval_score", "rank", "retrieval_model",
                     "generated_at"]
