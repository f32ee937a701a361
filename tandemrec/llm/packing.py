"""Packs tokenised documents into training sequences of a fixed length.

Only the number of pieces of each length decides how sequences are filled, so
the plan is made from at most ``capacity`` counts, however many documents there
are. Pieces longer than a third of a sequence meet at most in twos: the longest
takes the longest that still fits beside it. The shorter ones then go, longest
first, into the smallest gap that holds them. The plan has one line for each run of
sequences that are filled alike, and every piece finds its place from its rank
among the pieces of its length.
"""

from __future__ import annotations

import base64
import os
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tandemrec.llm.storage import stored

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
END_OF_DOCUMENT = 2


def load_encoding(path: str):
    """The byte-level vocabulary of a rank file (one base64 token and its id per line)."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def pieces(docs: DataFrame, capacity: int, ranks_path: str, with_ids: bool = False, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Tokenise every text, end it with an end-of-document id and cut what is longer than ``capacity``.

    All pieces of a cut document are full but the first, which takes the
    remainder. Returns ``doc_id, piece, start, length, ids_crc32`` and, on
    request, the ``ids``.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def encode(batches):
        encoding = load_encoding(ranks_path)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"),
                                END_OF_DOCUMENT).astype("<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity)  # of a full piece; the first one starts at 0
                    part = ids[start:end]
                    rows.append((doc, piece, start, len(part), zlib.crc32(part.tobytes()), *[part] * with_ids))
            columns = list(zip(*rows)) if rows else [[]] * len(names)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, piece int, start long, length long, ids_crc32 long"
                           + ", ids array<int>" * with_ids)


@dataclass
class Run:
    """``bins`` sequences from number ``first`` on that are filled alike: (length, pieces, offset) each."""
    first: int
    bins: int
    filled: list[tuple[int, int, int]]
    gap: int


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Run]:
    """Fill sequences with ``counts[length]`` pieces of each length."""
    left = {size: n for size, n in counts.items() if n}
    runs: list[Run] = []
    opened = 0

    def open_run(bins: int, filled: list[tuple[int, int]]) -> None:
        nonlocal opened
        run = Run(opened, bins, [], capacity)
        for size, n in filled:
            run.filled.append((size, n, capacity - run.gap))
            run.gap -= size * n
        runs.append(run)
        opened += bins

    large = sorted((size for size in left if 3 * size > capacity), reverse=True)
    for size in large:
        while left[size]:
            mate = next((x for x in large if x <= min(size, capacity - size) and left[x] > (x == size)), None)
            if mate is None:
                open_run(left[size], [(size, 1)])
                left[size] = 0
            elif mate == size:
                open_run(left[size] // 2, [(size, 2)])
                left[size] %= 2
            else:
                pairs = min(left[size], left[mate])
                open_run(pairs, [(size, 1), (mate, 1)])
                left[size] -= pairs
                left[mate] -= pairs

    for size in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while n := left[size]:
            run = min((r for r in runs if r.gap >= size), key=lambda r: (r.gap, r.first), default=None)
            room = (run.gap if run else capacity) // size
            each = min(room, n)
            bins = n // each
            if run is None:
                open_run(bins, [(size, each)])
            else:
                bins = min(bins, run.bins)
                if bins < run.bins:  # the rest of the run stays as it is
                    runs.append(Run(run.first + bins, run.bins - bins, list(run.filled), run.gap))
                    run.bins = bins
                run.filled.append((size, each, capacity - run.gap))
                run.gap -= each * size
            left[size] -= bins * each
    return runs


def pack_documents(docs: DataFrame, ranks_path: str | None = None, capacity: int = 1024, with_ids: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every piece of every document: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    ``ranks_path`` is the vocabulary's rank file and defaults to
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    ``start`` counts the ids of the document before the piece, ``ids_crc32`` is
    the checksum of its ids as little-endian 32-bit numbers, and ``offset`` its
    place in the sequence. A null text counts as empty and gives a piece with
    the end-of-document id alone; rows that repeat an id are packed one by one;
    an empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    # Pieces of one length can be most of the table, so they are ranked in shares.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cut = stored(pieces(docs, capacity, path, with_ids, id_col, text_col)
                 .withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)).cast("int")), "pieces")
    sizes = cut.groupBy("length", "share").agg(F.count("*").alias("n"))
    before = sizes.select("length", "share", (F.sum("n").over(Window.partitionBy("length").orderBy("share"))
                                              - F.col("n")).alias("before"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    lines, ranked = [], dict.fromkeys(counts, 0)
    for run in plan_sequences(counts, capacity):
        for size, each, offset in run.filled:
            lines.append((size, ranked[size], run.first, each, offset))
            ranked[size] += run.bins * each
    plan = np.array(sorted(lines), np.int64).reshape(-1, 5)
    starts = (plan[:, 0] << 48) + plan[:, 1]

    def place(batches):
        for batch in batches:
            length, rank = np.asarray(batch.column("length")), np.asarray(batch.column("rank"))
            line = plan[np.searchsorted(starts, (length << 48) + rank, "right") - 1]
            nth = rank - line[:, 1]
            kept = [batch.column(name) for name in batch.schema.names if name != "rank"]
            yield pa.record_batch(
                [*kept, pa.array(line[:, 2] + nth // line[:, 3]), pa.array(line[:, 4] + nth % line[:, 3] * length)],
                [*(name for name in batch.schema.names if name != "rank"), "sequence_id", "offset"])

    order = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    ranks = (cut.withColumn("nth", F.row_number().over(order)).join(before, ["length", "share"])
             .withColumn("rank", F.col("before") + F.col("nth") - 1))
    columns = [name for name in cut.columns if name != "share"]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cut.schema if f.name != "share")
    return ranks.select(*columns, "rank").mapInArrow(place, f"{fields}, sequence_id long, offset long")
