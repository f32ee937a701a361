"""Phrases of two and three words that stand together more often than their words would by chance.

Counts are kept as sorted streams. Each word of a text adds one row: the pair that
it begins, and the word after it. Once sorted, rows of one pair
follow each other, so one pass over a stream counts pairs and triples together;
nothing is looked up in a hash table, and memory does not grow with the text. The
frequent phrases are then merged with themselves in step, once in the order of
their beginnings and once in the order of their ends, which gives the counts of
both parts of every phrase and of the phrases that extend it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tandemrec.llm.storage import stored

#: Lower-cases A-Z and turns whatever ends a piece into a full stop.
PLAIN = bytes(46 if chr(c) in ".,;:!?\n\v\f\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Words counted at once; with their successors they have fewer than 2 ** BITS names.
WINDOW = 1 << 20
BITS = 21
#: Bytes of text whose words are taken at once.
TEXT_BYTES = 8_000_000
#: Documents that tell which pairs are so common that their rows are dealt out further.
SAMPLED_DOCUMENTS = 2000
#: Share of all words from which on a pair is that common, and the tasks its rows then go to.
COMMON, SHARES = 1e-3, 64
COUNTS = "lang string, phrase string, next string, n long"


def count_rows(lang: str, words: list[bytes]):
    """Rows ``(lang, phrase, next, n)`` for words in which a full stop ends each piece.

    Single words and the empty phrase, which counts all words, have no next word;
    neither has a pair at the end of a piece.
    """
    for at in range(0, len(words), WINDOW):
        some = words[at:at + WINDOW + 2]
        names = {word: name for name, word in enumerate(dict.fromkeys([b".", *some]))}
        code = np.fromiter(map(names.__getitem__, some), np.int64, len(some))
        text = pa.array([b"", *list(names)[1:]], pa.string())
        first, second, third = (np.r_[code[k:], np.zeros(k, np.int64)][:WINDOW] for k in range(3))
        single = np.bincount(first, minlength=len(names))
        single[0] = np.count_nonzero(first)
        pairs = (first > 0) & (second > 0)
        keys = np.sort((first << 2 * BITS | second << BITS | third)[pairs])
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
        keys, n = keys[starts], np.diff(np.r_[starts, len(keys)])
        used, mask = np.flatnonzero(single), (1 << BITS) - 1
        phrase = pc.binary_join_element_wise(text.take(pa.array(keys >> 2 * BITS)), text.take(pa.array(keys >> BITS & mask)), " ")
        yield batch_of(lang, text.take(pa.array(used)), pa.array([""] * len(used), pa.string()), single[used])
        yield batch_of(lang, phrase, text.take(pa.array(keys & mask)), n)


def words_of(texts: list[bytes]) -> list[bytes]:
    return b"\n".join(texts).translate(PLAIN).replace(b".", b" . ").split()


def batch_of(lang: str, phrase: pa.Array, following: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    langs = pa.DictionaryArray.from_arrays(pa.array(np.zeros(len(n), np.int32)), pa.array([lang], pa.string())).cast(pa.string())
    return pa.record_batch([langs, phrase, following, pa.array(n, pa.int64())], ["lang", "phrase", "next", "n"])


def phrase_rows(docs: DataFrame) -> DataFrame:
    """Counts of ``docs`` (lang, text), summed over some texts at a time."""
    def count(batches):
        waiting: dict[str, list[bytes]] = {}
        size: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                waiting.setdefault(lang, []).append(text)
                size[lang] = size.get(lang, 0) + len(text)
                if size[lang] >= TEXT_BYTES:
                    size[lang] = 0
                    yield from count_rows(lang, words_of(waiting.pop(lang)))
        for lang, texts in waiting.items():
            yield from count_rows(lang, words_of(texts))

    return docs.mapInArrow(count, COUNTS)


def stream_counts(batches, least: int):
    """Total counts of phrases from sorted ``(phrase, lang, next, n, share)`` rows.

    What lies whole within a batch comes out if it counts ``least`` or more. What may
    go on in the batch before or after, or in the share of another task, comes out in parts.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        phrase, lang, following, n, share = batch.columns
        changed = [np.r_[True, pc.not_equal(c.slice(1), c.slice(0, len(c) - 1)).to_numpy(zero_copy_only=False)] for c in (phrase, lang, following)]
        for new, whole in ((changed[0] | changed[1], False), (changed[0] | changed[1] | changed[2], True)):
            starts = np.flatnonzero(new)
            total = np.add.reduceat(n.to_numpy(), starts)
            keep = (total >= least) | (share.to_numpy()[starts] > 0)
            keep[[0, -1]] = True
            at = pa.array(starts[keep])
            names, total = phrase.take(at), total[keep]
            if whole:
                last = following.take(at)
                longer = pc.not_equal(last, "")
                names = pc.binary_join_element_wise(names, last, " ").filter(longer)
                at, total = at.filter(longer), total[longer.to_numpy(zero_copy_only=False)]
            yield pa.record_batch([lang.take(at), names, pa.array(total)], ["lang", "phrase", "n"])


def common_pairs(docs: DataFrame) -> list[str]:
    """Pairs that hold a large share of a sample's words, ``1 / COMMON`` at most. They only decide where rows are counted."""
    some = docs.sample(min(1.0, SAMPLED_DOCUMENTS / max(1, docs.count())), seed=1)
    counts = phrase_rows(some).groupBy("phrase").agg(F.sum("n").alias("n"))
    n = counts.where("phrase = ''").select("n").first()
    return [r["phrase"] for r in counts.where((F.col("n") >= COMMON * n[0]) & F.col("phrase").contains(" ")).collect()] if n else []


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``(lang, phrase, n)`` of all phrases of up to three words that occur ``least`` times; the empty phrase counts all words."""
    order = ["phrase", "lang", "next"]
    share = F.when(F.col("phrase").isin(common_pairs(docs)), 1 + F.pmod(F.xxhash64("next"), F.lit(SHARES))).otherwise(0)
    rows = phrase_rows(docs).select(*order, "n", share.cast("int").alias("share"))
    sums = rows.repartition("phrase", "share").sortWithinPartitions(*order).mapInArrow(
        lambda batches: stream_counts(batches, least), "lang string, phrase string, n long")
    return sums.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, min_count: int = 10, part_percent: int = 50, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``(lang, phrase, a, l, r, n, score)`` for the phrases of two and three words of each language.

    ``a`` counts the phrase, at least ``min_count`` times, ``l`` and ``r`` its first and its second part, ``n``
    all words of the language. ``score`` is a * a / (l * r) in millionths, rounded down, where the phrase is cut so
    that it is least (then after the fewest words). A pair is left out where a triple around it
    has ``part_percent`` of its count or more. Case counts outside A-Z only, phrases end
    at punctuation and line breaks, and their words are joined by spaces. A null language is ``und``; null and
    empty texts, and an empty table, add nothing; repeated rows count each time; other columns are ignored.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    counts = stored(phrase_counts(texts, min_count), "phrase-counts")
    words = F.split("phrase", " ")
    part = lambda start, end: F.array_join(F.slice("words", F.lit(start), end), " ")
    phrases = counts.withColumn("words", words).where(F.size("words") > 1).withColumnRenamed("n", "a")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("begin"),
                       F.array_join(F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")), " ").alias("rest"))
    begins = counts.select("lang", F.col("phrase").alias("begin"), F.col("n").alias("l"))
    rests = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    parts = cuts.join(begins.hint("merge"), ["lang", "begin"]).join(rests.hint("merge"), ["lang", "rest"])
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    share = parts.select("*", whole("a").alias("da"), whole("l").alias("dl"), whole("r").alias("dr"))
    score = F.expr("cast((da * da) as decimal(31,0)) * 1000000BD div (dl * dr)")
    scored = share.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    longer = (phrases.where(F.size("words") == 3)
              .select("lang", F.explode(F.array(part(1, 2), part(2, 2))).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = scored.join(longer.hint("merge"), ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < part_percent * F.col("a")))
    totals = counts.where("phrase = ''").select("lang", "n")  # a row for each language
    return kept.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_collocations(found: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language by score, count and spelling, with their ``rank``."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    place = lambda *groups: F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    # The first of a language are among the first of its shares, so one task ranks a bounded number of phrases.
    some = found.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    some = some.withColumn("rank", place("lang", "share")).where(F.col("rank") <= most).drop("share")
    return some.withColumn("rank", place("lang").cast("long")).where(F.col("rank") <= most)
