"""Removes every passage of a corpus that also stands somewhere else, exactly to the byte.

A passage of ``length`` bytes (a window) counts as repeated if it starts at two
places or more. Windows are not compared all with all: each is filed under the
``GRAM`` bytes in it with the least hash, its anchor, so equal windows share
their anchor and stand at the same distance from it. Neighbouring windows with
one anchor form a segment. Segments that are equal as a whole are repeated; where others
share an anchor, the suffixes of their texts are sorted, and neighbours in that
order tell how far a text goes on like any other one.

Boilerplate with different text around it can put one anchor into a good part of
all documents. The segments of such a crowded anchor never meet in one task: one of each
kind is cut into its windows, and these are counted by their hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tandemrec.llm.storage import stored
from tandemrec.llm.suffixes import common_prefixes, suffix_order

GRAM = 64
#: Windows of a long text that are filed at once.
CHUNK = 1 << 20
#: An anchor with more segments than this is crowded. It bounds the texts whose suffixes one task sorts together.
CROWD = 4096
#: Rows with one key are dealt to so many tasks when they look up whether the key is repeated.
SHARES = 8


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each position on, made by doubling."""
    h, size = text.astype(np.uint64) + np.uint64(1), 1
    while size < GRAM:
        h = h[:-size] * np.uint64(0x9E3779B97F4A7C15) + h[size:]
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        size *= 2
    return h


def segments_of(text: bytes, length: int) -> list[tuple[int, int, int, int, int]]:
    """``start, end, anchor position, anchor hash, hash of the whole segment`` for each segment of a text."""
    out, grams = [], length - GRAM + 1
    for base in range(0, len(text) - length + 1, CHUNK):
        part = np.frombuffer(text, np.uint8, min(CHUNK + length - 1, len(text) - base), base)
        h = gram_hashes(part)
        least = (h >> np.uint64(32) << np.uint64(32)) | np.arange(len(h), dtype=np.uint64)
        size = 1
        while 2 * size <= grams:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < grams:
            least = np.minimum(least[:size - grams], least[grams - size:])
        anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        ends = np.r_[first[1:], len(anchor)] + length - 1
        found = h[anchor[first]].view(np.int64)
        for start, end, at, gram in zip((first + base).tolist(), (ends + base).tolist(), (anchor[first] + base).tolist(), found.tolist()):
            out.append((start, end, at, gram, xxhash.xxh3_64_intdigest(text[start:end], at - start) - (1 << 63)))
    return out


def telling_columns(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Columns that tell the rows apart, and in each the first row with the same value.

    Where the same rows agree in a stretch of such columns, its first and last
    one say enough. A stretch has ``GRAM`` columns at most, so no window fits in.
    """
    columns = np.flatnonzero((rows != rows[0]).any(axis=0))
    some = rows[:, columns]
    order = np.argsort(some, axis=0, kind="stable")
    ranked = np.take_along_axis(some, order, 0)
    new = np.r_[np.ones((1, len(columns)), bool), ranked[1:] != ranked[:-1]]
    first = np.maximum.accumulate(np.where(new, np.arange(len(rows))[:, None], 0), axis=0)
    same = np.empty_like(order)
    np.put_along_axis(same, order, np.take_along_axis(order, first, 0), 0)
    change = (same[:, 1:] != same[:, :-1]).any(axis=0) | (columns[1:] // GRAM != columns[:-1] // GRAM)
    keep = np.r_[True, change] | np.r_[change, True] if len(columns) else np.zeros(0, bool)
    return columns[keep], same[:, keep]


def repeated_starts(texts: list[bytes], anchors: list[int], length: int) -> list[list[tuple[int, int]]]:
    """For each of several different texts, the parts that a repeated window covers.

    ``anchors`` are the places that line up. Only columns in which the texts
    differ, or one begins or ends, go into the sorted sequence.
    """
    width = 2 * length
    rows = np.zeros((len(texts), width), np.int64)
    rows[:] = -1 - np.arange(len(texts))[:, None]  # outside its text a row is like no other
    offsets = [length - at for at in anchors]
    for row, text, offset in zip(rows, texts, offsets):
        row[offset:offset + len(text)] = np.frombuffer(text, np.uint8)
    columns, names = telling_columns(rows)
    v = len(columns)
    names = names + np.arange(v) * len(texts) + 1
    symbols = np.hstack([names, np.zeros((len(texts), 1), np.int64)]).ravel().tolist()
    order = suffix_order(symbols)
    common = np.array(common_prefixes(symbols, order) + [0])
    best = np.zeros(len(symbols), np.int64)
    best[order] = np.maximum(common[:-1], common[1:])
    edges = np.r_[columns, width]  # where a text first differs from its nearest neighbour
    low = np.r_[0, columns + 1]
    out = []
    for k, (text, offset) in enumerate(zip(texts, offsets)):
        mine = np.minimum(best[k * (v + 1):(k + 1) * (v + 1)], v - np.arange(v + 1))
        differs = edges[np.arange(v + 1) + mine]
        start = np.maximum(low, offset)
        last = np.minimum(np.minimum(edges, offset + len(text) - length), differs - length)
        out.append([(int(a) - offset, int(b) - offset + length) for a, b in zip(start, last) if a <= b])
    return out


def grouped(batches, key: int):
    """Batches of complete groups from rows sorted by column ``key``."""
    kept = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if kept is None else pa.concat_tables([kept, table])
        keys = table.column(key).to_numpy()
        if len(keys):
            last = int(np.searchsorted(keys, keys[-1]))
            if last:
                yield table.slice(0, last)
            kept = table.slice(last)
    if kept is not None and kept.num_rows:
        yield kept


def classify(batches):
    """Mark segments that stand elsewhere as a whole, and those that are to be compared with others."""
    for table in grouped(batches, 0):
        gram, segment = (table.column(c).to_numpy() for c in (0, 1))
        new_gram = np.r_[True, gram[1:] != gram[:-1]]
        new = new_gram | np.r_[True, segment[1:] != segment[:-1]]
        copies = np.diff(np.r_[np.flatnonzero(new), len(new)])[np.cumsum(new) - 1]
        kinds = np.add.reduceat(new, np.flatnonzero(new_gram))[np.cumsum(new_gram) - 1]
        singles = np.add.reduceat(new & (copies == 1), np.flatnonzero(new_gram))[np.cumsum(new_gram) - 1]
        compare = new & (kinds > 1) & (singles > 0)
        keep = (copies > 1) | compare
        out = table.append_column("whole", pa.array(copies > 1)).append_column("compare", pa.array(compare)).filter(pa.array(keep))
        yield from out.select(["doc_id", "mark", "start", "end", "at", "gram", "whole", "compare"]).to_batches()


def repeated_rows(rows: DataFrame, *key: str) -> DataFrame:
    """The rows whose key also stands in another row.

    Keys are counted before they are shuffled, and a frequent key is looked up in ``SHARES`` tasks.
    """
    several = rows.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1")
    several = several.select(*key, F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    share = F.pmod(F.xxhash64("doc_id", "start"), F.lit(SHARES)).cast("int")
    return rows.withColumn("share", share).join(several, [*key, "share"], "left_semi").drop("share")


def repeated_parts(docs: DataFrame, length: int, crowd: int) -> DataFrame:
    """``(doc_id, mark, start, end)``: parts of the texts (bytes) that repeated windows cover; they may overlap."""
    def cut(batches):
        for batch in batches:
            rows = [(gram, whole, doc, mark, start, end, at) for doc, mark, text in
                    zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2))
                    for start, end, at, gram, whole in segments_of(text.as_py(), length)]
            columns = list(zip(*rows)) if rows else [[]] * 7
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns[:4]] + [pa.array(c, pa.int32()) for c in columns[4:]],
                                  ["gram", "segment", "doc_id", "mark", "start", "end", "at"])

    def compare(batches):
        for table in grouped(batches, 0):
            gram = table.column(0).to_numpy()
            first = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]])
            doc, mark, start, at = (table.column(c).to_numpy() for c in (1, 2, 3, 4))
            texts, rows = table.column(5).to_pylist(), []
            for a, b in zip(first.tolist(), [*first[1:].tolist(), len(gram)]):
                for k, parts in enumerate(repeated_starts(texts[a:b], (at[a:b] - start[a:b]).tolist(), length), a):
                    rows += [(doc[k], mark[k], start[k] + x, start[k] + y) for x, y in parts]
            columns = list(zip(*rows)) if rows else [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "mark", "start", "end"])

    def windows(batches):
        # A part holds up to ``length`` windows, so a few hundred parts at once keep the lists short.
        for some in (batch.slice(at, 256) for batch in batches for at in range(0, len(batch), 256)):
            rows = [(xxhash.xxh3_128_digest(part[k:k + length]), doc, mark, start + k) for doc, mark, start, part in
                    zip(*(some.column(c).to_pylist() for c in range(4))) for k in range(len(part) - length + 1)]
            columns = list(zip(*rows)) if rows else [[]] * 4
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int32()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["window", "doc_id", "mark", "start"])

    segments = stored(docs.mapInArrow(cut, "gram long, segment long, doc_id long, mark long, start int, end int, at int"), "segments")
    # Stored, so Spark knows the size of this table and broadcasts it only if it is small.
    crowded = stored(segments.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > crowd).select("gram"), "crowded")
    found = stored(segments.join(crowded, "gram", "left_anti").repartition("gram").sortWithinPartitions("gram", "segment").mapInArrow(
        classify, "doc_id long, mark long, start int, end int, at int, gram long, whole boolean, compare boolean"), "found")
    many = segments.join(crowded, "gram", "left_semi")
    place = F.struct("doc_id", "mark", "start", "end", "at")
    kinds = many.groupBy("gram", "segment").agg(F.min(place).alias("place")).select("gram", "place.*", F.lit(True).alias("crowded"))

    wanted = (found.where("compare").select("gram", "doc_id", "mark", "start", "end", "at", F.lit(False).alias("crowded")).unionByName(kinds)
              .groupBy("doc_id", "mark").agg(F.collect_list(F.struct("gram", "start", "end", "at", "crowded")).alias("parts")))
    texts = stored(docs.join(wanted, ["doc_id", "mark"]).select("doc_id", "mark", "text", F.inline("parts"))
                   .select("gram", "doc_id", "mark", "start", "at", F.expr("substring(text, start + 1, end - start)").alias("part"), "crowded"), "parts")
    shared = (texts.where("not crowded").drop("crowded").repartition("gram").sortWithinPartitions("gram")
              .mapInArrow(compare, "doc_id long, mark long, start int, end int"))
    single = stored(texts.where("crowded").select("doc_id", "mark", "start", "part")
                    .mapInArrow(windows, "window binary, doc_id long, mark long, start int"), "windows")
    return (found.where("whole").select("doc_id", "mark", "start", "end").unionByName(shared)
            .unionByName(repeated_rows(many, "gram", "segment").select("doc_id", "mark", "start", "end"))
            .unionByName(repeated_rows(single, "window").select("doc_id", "mark", "start", (F.col("start") + length).alias("end"))))


def joined(parts: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching parts as one, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((p["start"], p["end"]) for p in parts):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def without_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text",
                    crowd: int = CROWD) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` for every row of ``docs``.

    ``removed`` are the longest runs of bytes (UTF-8, start and end) that windows of
    ``length`` bytes cover which also start anywhere else, in the same document too; ``kept`` is
    the rest as bytes. All copies go, the first one too. A null text counts as empty;
    texts shorter than ``length`` stay whole; repeated rows are copies of each other; other columns are ignored.
    ``length`` is at least 64. ``crowd`` is the number of segments with one anchor up to which their suffixes are
    sorted together; it changes where the work is done, not the result.
    """
    text: Column = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("doc_id"), F.xxhash64(text).alias("mark"), text.alias("text"))
    parts = stored(repeated_parts(rows, length, crowd), "repeats").groupBy("doc_id", "mark").agg(F.collect_list(F.struct("start", "end")).alias("parts"))

    def remove(batches):
        for batch in batches:
            n_bytes, removed, kept = [], [], []
            for text, parts in zip(batch.column(1), batch.column(2)):
                text, runs = text.as_py(), joined(parts.as_py() or [])
                n_bytes.append(len(text))
                removed.append([{"start": a, "end": b} for a, b in runs])
                kept.append(b"".join(text[a:b] for (_, a), (b, _) in zip([(0, 0), *runs], [*runs, (len(text), 0)])))
            span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
            yield pa.record_batch([batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())],
                                  ["doc_id", "n_bytes", "removed", "kept"])

    return (rows.join(parts, ["doc_id", "mark"], "left").select("doc_id", "text", "parts")
            .mapInArrow(remove, "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary"))
