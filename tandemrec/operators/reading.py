"""Ranking rows for news impressions: what was shown, whether it was clicked, and how it fits the reader's history.

The features of a log row come from its own reading history, the catalog and the train
log's histories, never from a label. A history is looked up in the catalog once for all log
rows that carry it, and what it holds joins the shown items last, so that no other join moves it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandemrec.functions.tokens import is_click, parsed_tokens, words

FEATURES = ["history_length", "item_history_count", "category_share", "subcategory_share"]


def history_counts(behaviors: DataFrame) -> DataFrame:
    """``(item_id, item_history_count)``: log rows whose reading history holds the item."""
    return (behaviors.select(F.explode(F.array_distinct(words("history"))).alias("item_id"))
            .groupBy("item_id").agg(F.count(F.lit(1)).alias("item_history_count")))


def history_key(history: str) -> F.Column:
    """16 bytes that stand for a history in joins; null where nothing was read."""
    return F.when(F.size(words(history)) > 0, F.unhex(F.md5(history))).alias("history_key")


def history_categories(behaviors: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(history_key, categories, subcategories)``: those of a history's items, one entry for each catalog item read."""
    read = behaviors.select("history").distinct().select(history_key("history"), F.explode(words("history")).alias("item_id"))
    return (read.join(catalog.select("item_id", "category", "subcategory"), "item_id")
            .groupBy("history_key").agg(F.collect_list("category").alias("categories"),
                                        F.collect_list("subcategory").alias("subcategories")))


def impression_ranking_rows(behaviors: DataFrame, catalog: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per valid token of ``behaviors`` with its target and the four reading features.

    Shares are 0 for an empty history and for an item that the catalog lacks; read items that it
    lacks count in the length only. ``counts`` are the ``history_counts`` of the train log.
    """
    shown = behaviors.select("impression_id", "user_id", F.size(words("history")).alias("history_length"), history_key("history"),
                             F.inline(parsed_tokens("impressions")))
    items = catalog.select("item_id", "category", "subcategory")
    rows = (shown.join(items, "item_id", "left").join(counts, "item_id", "left")
            .join(history_categories(behaviors, catalog), "history_key", "left"))

    def share(read: str, own: str) -> F.Column:
        same = F.size(F.filter(read, lambda c: c == F.col(own)))
        return F.when(F.col(read).isNotNull() & F.col(own).isNotNull(), same / F.col("history_length")).otherwise(0.0)

    return rows.select("impression_id", "user_id", "item_id", is_click(F.col("label_text")).cast("int").alias("target"),
                       "history_length", F.coalesce("item_history_count", F.lit(0)).alias("item_history_count"),
                       share("categories", "category").alias("category_share"),
                       share("subcategories", "subcategory").alias("subcategory_share"))
