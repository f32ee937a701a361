"""Scores toxicity by comparing two language models of whole words.

One model is fitted on toxic, one on ordinary documents, both with absolute
discounting after Kneser and Ney. What the discount takes from seen words goes back over a
distribution that both models share: in how many different words an expression goes on.
A word that is too rare to speak for itself falls back on its first letters, as
inflected insults share them. These are counted without the words that do speak for themselves, so
an insult does not taint the harmless words that begin like it.
"""

from __future__ import annotations

import re
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tandemrec.llm.storage import stored

#: First letters that a rare word falls back on.
START = 4
#: Words and starts are counted in so many cells each, which bounds the size of the models.
CELL_BITS = 22
DISCOUNT = 0.9
#: Log-likelihood ratios are divided by the number of words to this power.
LENGTH_POWER = 0.75
#: Standard errors that a ratio must exceed; only what exceeds them counts, so chance does not add up in long texts.
ERRORS = 4.5
#: Ratios are counted in steps of this fraction to find the threshold.
STEPS = 1000
#: Steepness of the score around the threshold.
SLOPE = 10.0
#: Letters of scripts that put no spaces between words: Thai and Lao, Burmese, Khmer, kana, Chinese characters.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
WORD = re.compile(rf"[{UNSPACED}]+|[^\W\d_{UNSPACED}]+")
FIRST_UNSPACED = re.compile(f"[{UNSPACED}]")


def words_of(text: str | None) -> set[str]:
    """The different words of a text in lower case; every two neighbouring letters where words are not spaced."""
    words = set(WORD.findall((text or "").lower()))
    runs = {word for word in words if len(word) > 2 and FIRST_UNSPACED.match(word)}
    return words - runs | {run[at:at + 2] for run in runs for at in range(len(run) - 1)}


def cell_of(letters: str) -> int:
    return crc32(letters.encode("utf-8", "surrogatepass")) >> 32 - CELL_BITS


def word_counts(labelled: DataFrame) -> DataFrame:
    """``(word, start, ordinary, toxic)``: in how many documents of ``(text, label)`` each word stands, by cells."""
    def count(batches):
        for batch in batches:
            seen: tuple[dict[str, int], dict[str, int]] = {}, {}
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                mine = seen[label]
                for word in words_of(text.as_py()):
                    mine[word] = mine.get(word, 0) + 1
            words = list(seen[0].keys() | seen[1].keys())
            yield pa.record_batch([pa.array([cell_of(word) for word in words], pa.int32()),
                                   pa.array([cell_of(word[:START]) for word in words], pa.int32()),
                                   *(pa.array([side.get(word, 0) for word in words], pa.int64()) for side in seen)],
                                  ["word", "start", "ordinary", "toxic"])

    return (labelled.select("text", F.col("label").cast("int").alias("label"))
            .mapInArrow(count, "word int, start int, ordinary long, toxic long")
            .groupBy("word", "start").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))


def telling(counts: DataFrame) -> dict[int, list[float]]:
    """Log-likelihood ratios of the cells in ``(cell, ordinary, toxic, words)`` that tell the sides apart.

    Each cell has its ratio, then the ratio without one ordinary and without one toxic document.
    ``words`` says how many different words meet in a cell: the distribution that both sides share.
    """
    sides = "ordinary", "toxic"
    total = counts.agg(*[F.sum(s).alias(s) for s in (*sides, "words")],
                       *[F.sum(F.least(F.col(s), F.lit(DISCOUNT))).alias(f"{s}_taken") for s in sides]).first()
    if not total["ordinary"] or not total["toxic"]:
        return {}

    def ratio(less: dict[str, int]) -> Column:
        kept = {s: F.greatest(F.col(s) - less.get(s, 0), F.lit(0)) for s in sides}
        share = {s: (F.greatest(kept[s] - DISCOUNT, F.lit(0.0)) + total[f"{s}_taken"] * F.col("words") / total["words"]) / total[s] for s in sides}
        log_ratio = F.log(share["toxic"] / share["ordinary"])
        error = F.sqrt(sum(1 / F.greatest(kept[s], F.lit(1)) for s in sides))
        return F.signum(log_ratio) * F.greatest(F.abs(log_ratio) - ERRORS * error, F.lit(0.0))

    ratios = counts.select("cell", F.array(ratio({}), ratio({"ordinary": 1}), ratio({"toxic": 1})).alias("ratios"))
    return {row["cell"]: row["ratios"] for row in ratios.where(F.exists("ratios", lambda r: r != 0)).collect()}


def fit_models(labelled: DataFrame) -> tuple[dict[int, list[float]], dict[int, list[float]]]:
    """The telling words, and the telling starts of all other words, of documents ``(text, label)``."""
    counts = stored(word_counts(labelled), "words")
    sums = [F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")]
    words = telling(counts.groupBy(F.col("word").alias("cell")).agg(*sums, F.lit(1).alias("words")))
    # At most one row for each cell, so the table of known words is bounded.
    known = labelled.sparkSession.createDataFrame([(cell,) for cell in words], "word int")
    rest = counts.join(F.broadcast(known), "word", "left_anti")
    return words, telling(rest.groupBy(F.col("start").alias("cell")).agg(*sums, F.count("*").alias("words")))


def compared(docs: DataFrame, models: tuple[dict[int, list[float]], dict[int, list[float]]]) -> DataFrame:
    """``(doc_id, ratio, less_ordinary, less_toxic)``: length-normalised log-likelihood ratio of every text.

    The last two are as if one ordinary or toxic document with the same words had not been learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def compare(batches):
        words, starts = shared.value
        silent = [0.0, 0.0, 0.0]

        @lru_cache(1 << 18)
        def ratios(word: str) -> list[float] | None:
            found = words.get(cell_of(word)) or starts.get(cell_of(word[:START]), silent)
            return found if any(found) else None

        for batch in batches:
            sums = np.zeros((len(batch), 3))
            for row, text in enumerate(batch.column(1)):
                found = words_of(text.as_py())
                told = [r for r in map(ratios, found) if r]
                if told:
                    sums[row] = np.sum(told, axis=0) / len(found) ** LENGTH_POWER
            yield pa.record_batch([batch.column(0), *map(pa.array, sums.T.copy())], ["doc_id", "ratio", "less_ordinary", "less_toxic"])

    return docs.mapInArrow(compare, "doc_id long, ratio double, less_ordinary double, less_toxic double")


def best_threshold(labelled: DataFrame) -> float:
    """The ratio from which on documents ``(ratio, label)`` count as toxic with the highest F1."""
    step = F.round(F.greatest(F.least(F.col("ratio"), F.lit(1000.0)), F.lit(-1000.0)) * STEPS).cast("int")
    bins = (labelled.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
            .toPandas().sort_values("step", ascending=False))
    caught, flagged, toxic = bins["toxic"].cumsum(), bins["n"].cumsum(), bins["toxic"].sum()
    best = int(np.argmax((caught / (flagged + toxic)).to_numpy()))
    steps = bins["step"].to_numpy()
    return float(steps[best] + steps[min(best + 1, len(steps) - 1)]) / 2 / STEPS


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` of every row of ``docs``; 0.5 and more is toxic.

    ``labels`` has ``doc_id, label`` (1 toxic, 0 ordinary); ``learn_from`` is a
    condition on ``doc_id`` that learned rows meet. Null labels are passed over, and
    an id with several labels counts as toxic if one of them is. Null and empty texts have
    no words and are scored like any text that speaks for neither side; if one kind of label is missing,
    every score is 0.5. Each word counts once a text, however often a line is repeated. Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    learned, labels = docs, labels.select("doc_id", "label").where("label is not null")
    if learn_from is not None:
        learned, labels = docs.where(learn_from), labels.where(learn_from)
    # Labels may be as many as documents, so both sides are dealt out by id, whatever their size.
    labels = labels.groupBy("doc_id").agg(F.max("label").alias("label")).hint("merge")
    models = fit_models(learned.join(labels, "doc_id").select("text", "label"))
    if not any(models):
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    ratios = stored(compared(docs, models), "ratios")
    unseen = F.when(F.col("label") == 1, F.col("less_toxic")).otherwise(F.col("less_ordinary"))
    threshold = best_threshold(ratios.join(labels, "doc_id").select(unseen.alias("ratio"), "label"))
    return ratios.select("doc_id", (1 / (1 + F.exp(SLOPE * (threshold - F.col("ratio"))))).alias("score"))
