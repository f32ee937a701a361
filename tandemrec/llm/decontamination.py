"""Finds passages of benchmark items inside documents by a multi-pattern search over words.

Items are cut into windows of consecutive words, and all windows are searched at
once in the manner of Wu and Manber. A shift table tells, from the last two
words under the search position, how far the next window can end at the
earliest, so most words are skipped; where a window can end, the buckets of that word
pair name the windows to compare.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandemrec.llm.storage import stored

#: Bytes of item text that one pass over the documents searches; more items take more passes.
#: The tables of a pass take over a hundred times as much memory in every task.
PASS_BYTES = 2 << 20
#: Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                   for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class WindowSearch:
    """Shift table and buckets for windows of one length."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str]]):
        self.length = length
        self.block = min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                block = window[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, length), length - end)
            self.buckets[window[-self.block:]][window] = items

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Starts of all windows in ``words``, with the items they belong to."""
        farthest, end, size, block = self.length - self.block + 1, self.length, len(words), self.block
        while end <= size:
            last = tuple(words[end - block:end])
            step = self.shift.get(last, farthest)
            if not step:
                items = self.buckets[last].get(tuple(words[end - self.length:end]))
                if items:
                    yield end - self.length, items
                step = 1
            end += step


def build_searches(items: list[tuple[str, bytes]], window: int) -> list[WindowSearch]:
    """One search for each length: full windows, and every shorter item as a whole."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            by_length[size][tuple(words[at:at + size])].add(item)
    return [WindowSearch(size, dict(found)) for size, found in by_length.items()]


def item_passes(benchmark: DataFrame, id_col: str, text_col: str, pass_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """The items in groups of bounded size; one empty group if there are none."""
    group, size, given = [], 0, False
    rows = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col(text_col).cast("binary"))
    for item, text in rows.where(F.col(text_col).isNotNull()).toLocalIterator():
        group.append((item, bytes(text)))
        size += len(text)
        if size >= pass_bytes:
            yield group
            group, size, given = [], 0, True
    if group or not given:
        yield group


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20,
                   id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                   pass_bytes: int = PASS_BYTES) -> DataFrame:
    """What each document shares with the benchmark, one row per row of ``docs``.

    Returns ``doc_id, n_words, n_hit`` (words inside a window of an item),
    ``spans`` (runs of such words as first and next word number), ``items`` (ids
    as text, sorted) and ``contaminated``: whether words were hit, and at least one
    in ``one_in`` of all words. A null or empty text has no words and no hits; items without
    words match nothing; items that repeat an id count once, and an item without an id has
    the id ''. Other columns are ignored. Each pass broadcasts at most ``pass_bytes`` of item text
    (and the rest of the item that reaches it), and ends before the next one starts.
    """
    spark = docs.sparkSession
    schema = "doc_id long, text binary, n_words long, spans array<struct<start:int,end:int>>, items array<string>"
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    out = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"),
                      F.lit(0).cast("long").alias("n_words"),
                      F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
                      F.array().cast("array<string>").alias("items"))

    def search(shared):
        def run(batches):
            searches = build_searches(shared.value, window)
            for batch in batches:
                n_words, spans, items = [], [], []
                for text, old, known in zip(batch.column(1), batch.column(3), batch.column(4)):
                    words = words_of(text.as_py())
                    hits, named = [(s["start"], s["end"]) for s in old.as_py()], set(known.as_py())
                    for one in searches:
                        for start, found in one.find(words):
                            hits.append((start, start + one.length))
                            named |= found
                    n_words.append(len(words))
                    spans.append(joined(hits))
                    items.append(sorted(named))
                yield pa.record_batch([batch.column(0), batch.column(1), pa.array(n_words, pa.int64()),
                                       pa.array(spans, pa.list_(span)), pa.array(items, pa.list_(pa.string()))],
                                      ["doc_id", "text", "n_words", "spans", "items"])
        return run

    for k, group in enumerate(item_passes(benchmark, item_col, "text", pass_bytes)):
        if k:  # passes in one plan would hold the tables of all of them at once
            out = stored(out, "hits")
        out = out.mapInArrow(search(spark.sparkContext.broadcast(group)), schema)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (out.drop("text").withColumn("n_hit", n_hit)
            .select("doc_id", "n_words", "n_hit", "spans", "items",
                    ((F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))


def joined(hits: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Overlapping and touching runs as one."""
    out: list[dict[str, int]] = []
    for start, end in sorted(hits):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out
