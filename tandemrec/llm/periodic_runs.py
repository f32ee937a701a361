"""Finds stretches of a text in which the same words come round again and again.

A run is a stretch of words with a smallest period: words that many places apart
are identical, no neighbouring word goes on with it, and it holds two periods at
least. Periods are searched by octave, 1, 2 to 3, 4 to 7 and so on. Boundaries
stand so close in an octave that every run of its periods holds one in reach of
its start and one in reach of its end. Around the boundaries a text is cut into
overlapping tiles, which are solved wherever there is room: Z-functions at each
boundary tell for all periods of the octave how far the words before and behind
it repeat. What the tiles find is dealt by text and period and joined up again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tandemrec.llm.storage import stored

#: An odd number, whose powers give words a weight by their place.
WEIGHT = 0x9E3779B97F4A7C15
#: Boundaries of one tile span about so many words.
TILE_WORDS = 4096
TILES = "array<struct<shortest:int,step:int,at:int,first:int,boundaries:int,words:array<int>>>"


def window_marks(codes: np.ndarray, size: int, weights: np.ndarray, inverse: np.ndarray) -> np.ndarray:
    """A value for each window of ``size`` words; equal windows have equal values."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * weights[:len(codes)])])
    return (sums[size:] - sums[:-size]) * inverse[:len(sums) - size]


def octaves(n: int, min_length: int):
    """``(shortest, step)`` for all octaves of periods that fit twice into ``n`` words.

    A run has equal words one period apart at ``max(period, min_length - period)``
    places in a row at least, so boundaries ``step`` apart can't miss them.
    """
    shortest = 1
    while 2 * shortest <= n:
        yield shortest, max(shortest, (min_length + 1) // 2)
        shortest *= 2


def returning(marks: np.ndarray, at: np.ndarray, shortest: int) -> np.ndarray:
    """Which windows (by their start) come again at a distance within the octave of ``shortest``.

    Half of a mark and the place of its window make one number, so sorted numbers
    hold the places of equal windows in a row. Two windows that share half a mark by
    chance cost a needless tile, no more.
    """
    half = marks >> np.uint64(32) << np.uint64(32)
    places = np.sort(half | np.arange(len(marks), dtype=np.uint64))
    inside = (at >= 0) & (at + shortest < len(marks))
    at = np.where(inside, at, 0)
    nearest = half[at] | (at + shortest).astype(np.uint64)
    found = places[np.minimum(np.searchsorted(places, nearest), len(places) - 1)]
    return inside & (found >= nearest) & (found < nearest + np.uint64(shortest))


def tiles_of(codes: np.ndarray, min_length: int, weights: np.ndarray, inverse: np.ndarray) -> list[dict]:
    """The tiles of a text that may hold a part of a run.

    Next to a boundary inside a run, half a step of words comes again one period
    later, before or behind it. Where no such window returns there is nothing to solve.
    """
    n, hashed = len(codes), codes.astype(np.uint64) * np.uint64(WEIGHT) ^ np.uint64(0x5BD1E995)
    least = (min_length + 1) // 2
    marks = np.sort(window_marks(hashed, least, weights, inverse)) if n >= min_length else hashed[:0]
    if not (marks[1:] == marks[:-1]).any():
        return []
    tiles = []
    for shortest, step in octaves(n, min_length):
        half = max(1, step // 2)
        marks = window_marks(hashed, half, weights, inverse)
        bounds = np.arange(0, n, step)
        live = np.flatnonzero(returning(marks, bounds, shortest) | returning(marks, bounds - half, shortest))
        if not len(live):
            continue
        many = max(1, TILE_WORDS // step)
        breaks = np.flatnonzero((np.diff(live) > 1) | (live[1:] // many != live[:-1] // many)) + 1
        for part in np.split(live, breaks):
            first, last = int(part[0]) * step, int(part[-1]) * step
            at = max(0, first - step)
            tiles.append({"shortest": shortest, "step": step, "at": at, "first": first - at, "boundaries": len(part),
                          "words": codes[at:last + step + 2 * shortest]})
    return tiles


def z_function(s: list[int], upto: int) -> list[int]:
    """For each of the first ``upto`` places of ``s``, how many symbols from there on equal its start."""
    n, left, right = len(s), 0, 0
    z = [n] + [0] * (upto - 1)
    for i in range(1, upto):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def solve_tile(words: list[int], shortest: int, step: int, first: int, boundaries: int) -> list[tuple[int, int, int]]:
    """``(period, start, end)``: stretches of the tile whose words come again one period later.

    A period that is a multiple of a smaller one of the same words is left out: the
    smaller octave finds that run.
    """
    n, found, opened = len(words), [], {}
    for b in range(first, first + boundaries * step, step):
        ahead = words[b:b + step + 2 * shortest]
        longest = min(2 * shortest, len(ahead))  # periods reach up to here, exclusive
        if longest <= shortest:
            break
        z = z_function(ahead, longest)
        behind = words[max(0, b - step):b][::-1]
        # From the place of the longest period back: how far do the words before it equal those before b?
        back = z_function([*behind, -1, *words[max(0, b - step):b + longest - 1][::-1]], len(behind) + longest - shortest + 1)
        multiples = set()
        for p in range(1, longest // 2 + 1):
            if z[p] >= shortest - p:
                low = max(2, -(-shortest // p))
                multiples.update(range(low * p, min(longest, z[p] + p + 1), p))
        for q in range(shortest, longest):
            before, after = back[len(behind) + longest - q], min(z[q], step)
            if before + after < step or q in multiples:
                continue
            start, end = b - before, b + after
            if q in opened and opened[q][1] >= start:
                opened[q][1] = end
            else:
                if q in opened:
                    found.append((q, *opened[q]))
                opened[q] = [start, end]
    return found + [(q, *span) for q, span in opened.items()]


def scanned(rows: DataFrame, min_length: int) -> DataFrame:
    """``rows`` (key, doc_id, text) with the text's words joined by single spaces, their number, and the tiles to solve."""
    def scan(batches):
        weights = inverse = np.ones(0, np.uint64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, texts, counts, tiles = batch.slice(at, 500), [], [], []
                for text in part.column(2):
                    words = (text.as_py() or b"").split()
                    if len(words) > len(weights):
                        size = 2 * len(words)
                        weights, inverse = (np.cumprod(np.full(size, base, np.uint64)) for base in (WEIGHT, pow(WEIGHT, -1, 1 << 64)))
                    names = {word: name for name, word in enumerate(dict.fromkeys(words))}
                    codes = np.fromiter(map(names.__getitem__, words), np.int32, len(words))
                    texts.append(b" ".join(words).decode())
                    counts.append(len(words))
                    tiles.append(tiles_of(codes, min_length, weights, inverse))
                tile = pa.struct([(f, pa.int32()) for f in ("shortest", "step", "at", "first", "boundaries")] + [("words", pa.list_(pa.int32()))])
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                                       pa.array(tiles, pa.list_(tile))], ["key", "doc_id", "text", "n_words", "tiles"])

    return rows.mapInArrow(scan, f"key long, doc_id long, text string, n_words long, tiles {TILES}")


def runs_of(tiles: DataFrame, min_length: int) -> DataFrame:
    """``(key, start, period, length)`` of every run, from tiles that know the ``key`` of their text."""
    def solve(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                tile = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                found = solve_tile(tile["words"], tile["shortest"], tile["step"], tile["first"], tile["boundaries"])
                period, start, end = zip(*found) if found else ((), (), ())
                shift = tile["at"]
                yield pa.record_batch([pa.array([tile["key"]] * len(found), pa.int64()), pa.array(period, pa.int32()),
                                       pa.array([s + shift for s in start], pa.int32()), pa.array([e + shift for e in end], pa.int32())],
                                      ["key", "period", "start", "end"])

    parts = tiles.mapInArrow(solve, "key long, period int, start int, end int")
    order = Window.partitionBy("key", "period").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    run = F.count_if(F.coalesce(F.col("start") > F.col("reached"), F.lit(True))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    joined = parts.withColumn("reached", reached).withColumn("run", run).groupBy("key", "period", "run").agg(
        F.min("start").cast("long").alias("start"), (F.max("end") + F.col("period") - F.min("start")).cast("long").alias("length"))
    return (joined.select("key", "start", F.col("period").cast("long").alias("period"), "length")
            .where(F.col("length") >= F.greatest(F.lit(min_length), 2 * F.col("period"))))


def collapsed(rows: DataFrame) -> DataFrame:
    """Texts without what their runs repeat: of each run only the words of its first period stay."""
    def collapse(batches):
        for batch in batches:
            kept = []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                text = text.as_py()
                if runs := runs.as_py():
                    words = text.split(" ")
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, [r["start"] + r["period"] for r in runs], 1)
                    np.add.at(depth, [r["start"] + r["length"] for r in runs], -1)
                    text = " ".join([words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0).tolist()])
                kept.append(text)
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_words"), batch.column("runs"), pa.array(kept, pa.string())],
                                  ["doc_id", "n_words", "runs", "kept"])

    return rows.select("doc_id", "n_words", "runs", "text").mapInArrow(
        collapse, "doc_id long, n_words long, runs array<struct<start:long,period:long,length:long>>, kept string")


def periodic_runs(docs: DataFrame, min_length: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, runs, kept)`` for every row of ``docs``.

    ``runs`` lists all runs of ``min_length`` words or more by start, then period; words
    are what ASCII white space parts, numbered from 0. ``kept`` holds the words, joined by
    single spaces, that no run repeats: a run's first period stays. A null text counts as
    empty and has no runs; rows that repeat an id each get a row; other columns are ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("key"), F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("binary").alias("text"))
    texts = stored(scanned(rows, min_length), "scanned-texts", compression="zstd")
    tiles = texts.where(F.size("tiles") > 0).select("key", F.inline("tiles"))
    # Tiles are small but take long to solve, so they are dealt to a set number of tasks, not by their size.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = (runs_of(tiles.repartition(tasks, "key", "shortest", "at"), min_length)
            .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs")))
    none = F.array().cast("array<struct<start:long,period:long,length:long>>")
    whole = texts.where(F.size("tiles") == 0).select("doc_id", "n_words", none.alias("runs"), F.col("text").alias("kept"))
    searched = (texts.where(F.size("tiles") > 0).select("key", "doc_id", "n_words", "text").join(runs, "key", "left")
                .withColumn("runs", F.coalesce("runs", none)))
    return whole.unionByName(collapsed(searched))
