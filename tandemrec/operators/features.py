"""User and item statistics from the train split, and genre fields of the catalog.

All statistics come from one grouped aggregate per key, computed with partial
(map-side) aggregation, so a hot item or user costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN_GENRE = "(no genres listed)"

USER_FEATURES = ["user_rating_count", "user_mean_rating", "user_min_rating", "user_max_rating",
                 "user_std_rating", "user_positive_count", "user_first_interaction_ts",
                 "user_last_interaction_ts", "user_positive_ratio", "user_activity_span",
                 "user_active_days_approx"]

ITEM_FEATURES = ["item_rating_count", "item_mean_rating", "item_min_rating", "item_max_rating",
                 "item_std_rating", "item_positive_count", "item_first_interaction_ts",
                 "item_last_interaction_ts", "item_positive_ratio", "item_popularity_rank",
                 "item_genres", "item_genre_count"]


def _stats(df: DataFrame, key: str, prefix: str, rating_col: str, label_col: str,
           ts_col: str) -> DataFrame:
    r = F.col(rating_col)
    agg = (df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(r).alias(f"{prefix}rating_count"),
        F.avg(r).alias(f"{prefix}mean_rating"),
        F.min(r).alias(f"{prefix}min_rating"),
        F.max(r).alias(f"{prefix}max_rating"),
        F.coalesce(F.stddev_samp(r), F.lit(0.0)).alias(f"{prefix}std_rating"),
        F.sum(F.col(label_col).cast("long")).alias(f"{prefix}positive_count"),
        F.min(ts_col).alias(f"{prefix}first_interaction_ts"),
        F.max(ts_col).alias(f"{prefix}last_interaction_ts")))
    return agg.withColumn(
        f"{prefix}positive_ratio",
        F.try_divide(F.col(f"{prefix}positive_count").cast("double"),
                     F.col(f"{prefix}rating_count").cast("double")))


def user_features(train: DataFrame, user_col: str = "user_id", rating_col: str = "rating",
                  label_col: str = "label", ts_col: str = "timestamp") -> DataFrame:
    """Per-user rating statistics, positives and activity span (seconds and days)."""
    s = _stats(train, user_col, "user_", rating_col, label_col, ts_col)
    span = F.col("user_last_interaction_ts") - F.col("user_first_interaction_ts")
    return s.select(F.col(user_col).alias("user_id"), *USER_FEATURES[:9],
                    span.cast("long").alias("user_activity_span"),
                    (span / F.lit(86400.0)).alias("user_active_days_approx"))


def popularity_rank(stats: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Competition rank (1, 2, 2, 4) by ``count_col`` descending: one plus the number
    of rows with a larger count. Computed on the histogram of counts, which has
    far fewer rows than the table, then joined back."""
    hist = stats.groupBy(count_col).agg(F.count(F.lit(1)).alias("_rows"))
    larger = Window.orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(count_col, (F.lit(1) + F.coalesce(F.sum("_rows").over(larger), F.lit(0)))
                        .cast("int").alias(rank_col))
    return stats.join(ranks, count_col, "left")


def item_genre_enrichment(items: DataFrame, movies: DataFrame, item_col: str = "item_id",
                          movie_col: str = "movieId", genres_col: str = "genres",
                          unknown_genre: str = UNKNOWN_GENRE) -> DataFrame:
    """Left-join the catalog's genres. Null, empty or unmatched gives the unknown token
    and count 0; otherwise the count of '|'-separated parts, empty parts included."""
    cat = movies.select(F.col(movie_col).alias(item_col), F.col(genres_col).alias("_g"))
    g = F.col("_g")
    genres = F.when(g.isNull() | (g == F.lit("")), F.lit(unknown_genre)).otherwise(g)
    count = F.when(genres == F.lit(unknown_genre), F.lit(0)).otherwise(
        F.size(F.split(genres, r"\|", -1)))
    return (items.join(cat, item_col, "left")
            .withColumn("item_genres", genres)
            .withColumn("item_genre_count", count.cast("int"))
            .drop("_g"))


def item_features(train: DataFrame, movies: DataFrame, item_col: str = "item_id",
                  rating_col: str = "rating", label_col: str = "label",
                  ts_col: str = "timestamp", unknown_genre: str = UNKNOWN_GENRE) -> DataFrame:
    """Per-item statistics of the train rows, popularity rank and genre fields.
    Only items seen in train appear."""
    s = _stats(train, item_col, "item_", rating_col, label_col, ts_col)
    s = popularity_rank(s, "item_rating_count", "item_popularity_rank")
    s = item_genre_enrichment(s, movies, item_col=item_col, unknown_genre=unknown_genre)
    return s.select(F.col(item_col).alias("item_id"), *ITEM_FEATURES)


def genre_explode(movies: DataFrame, item_col: str = "movieId",
                  genres_col: str = "genres") -> DataFrame:
    """One row per (movie, '|'-separated genre part) over the whole catalog, has_genre 1.
    Parts are kept as they are; a null genres value keeps one null row."""
    return movies.select(F.col(item_col).alias("movieId"),
                         F.explode_outer(F.split(F.col(genres_col), r"\|", -1)).alias("genre"),
                         F.lit(1).alias("has_genre"))
