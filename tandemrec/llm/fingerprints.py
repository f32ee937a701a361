"""Fingerprints whose likeness follows the likeness of the texts.

The terms of a document are its words and its pairs of neighbouring words. The
hash of a term votes on every bit of the fingerprint, for one or for zero, with
a weight that grows with the logarithm of the term's count. Fingerprints within
a few bits of each other are found over permuted block tables: when the bits are
cut into more blocks than bits may differ, two near fingerprints agree on the
blocks left over, and there is one table for every choice of those.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tandemrec.llm.bits import count_set_bits

BITS = 128
MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each number over the whole number."""
    x = (x ^ x >> np.uint64(30)) * MULTIPLIERS[0]
    x = (x ^ x >> np.uint64(27)) * MULTIPLIERS[1]
    return x ^ x >> np.uint64(31)


def fingerprint_of(text: bytes | None) -> str:
    """Fingerprint of one text as 32 hex digits; all zeros without words."""
    words = (text or b"").lower().split()
    if not words:
        return "0" * (BITS // 4)
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    pairs = mixed(single[:-1] * np.uint64(3) + single[1:])
    terms, counts = np.unique(np.concatenate([single, pairs]), return_counts=True)
    votes = np.repeat(terms, np.log2(counts).astype(np.int64) + 1)
    halves = [np.packbits(2 * count_set_bits(part) > len(votes)).tobytes() for part in (votes, mixed(votes))]
    return b"".join(halves).hex()


def fingerprint_texts(docs: DataFrame, text_cols: list[str], keep: list[str]) -> DataFrame:
    """The ``keep`` columns, and for each text column ``c`` its fingerprint as ``c_fingerprint``.

    Equal texts have equal fingerprints. A null or empty text has the fingerprint zero.
    """
    def compute(batches):
        for batch in batches:
            marks = [pa.array([fingerprint_of(text.as_py()) for text in batch.column(c)], pa.string()) for c in text_cols]
            yield pa.record_batch([*(batch.column(c) for c in keep), *marks], [*keep, *(f"{c}_fingerprint" for c in text_cols)])

    rows = docs.select(*keep, *[F.col(c).cast("binary").alias(c) for c in text_cols])
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema]
    return rows.mapInArrow(compute, ", ".join([*fields, *(f"`{c}_fingerprint` string" for c in text_cols)]))


def differing_bits(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    number = lambda mark, at: F.conv(F.substring(mark, at, 16), 16, -10).cast("long")
    return sum(F.bit_count(number(a, at).bitwiseXOR(number(b, at))) for at in range(1, BITS // 4, 16))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits: 1 for equal texts, about a half for texts that have nothing in common."""
    return 1 - differing_bits(a, b) / F.lit(float(BITS))


def near_fingerprints(marks: DataFrame, queries: DataFrame, radius: int = 3, spare: int = 1) -> DataFrame:
    """``(query, fingerprint, bits)``: all fingerprints of ``marks`` within ``radius`` bits of each of ``queries``.

    Both tables have a column ``fingerprint``; equal ones are searched once, so
    join the result with the documents to get at copies.
    """
    digits, blocks = BITS // 4, radius + spare
    edges = [digits * k // blocks for k in range(blocks + 1)]
    tables = list(combinations(range(blocks), spare))

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        keys = [F.concat(F.lit(f"{k}:"), *[F.substring("fingerprint", edges[b] + 1, edges[b + 1] - edges[b]) for b in table])
                for k, table in enumerate(tables)]
        rows = rows.select("fingerprint").where("fingerprint is not null").distinct()
        return rows.select(F.col("fingerprint").alias(name), F.explode(F.array(*keys)).alias("key"))

    bits = differing_bits(F.col("query"), F.col("fingerprint"))
    return (keyed(queries, "query").join(keyed(marks, "fingerprint"), "key").where(bits <= radius)
            .select("query", "fingerprint", bits.alias("bits")).distinct())
