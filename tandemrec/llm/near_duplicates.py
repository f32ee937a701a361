"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

Every document gets a 64-bit fingerprint: each of its word shingles is hashed,
and a bit is set where more than half of the hashes set it. Two documents are
linked when their fingerprints differ in at most ``max_bits`` bits, and linked
documents form groups.

The search splits the 64 bits into parts and gives each part a threshold. When
the thresholds add up to ``max_bits - parts + 1``, two fingerprints within
``max_bits`` must come within the threshold of at least one part. Bits that
move together share a part, and dynamic programming on estimated candidate
counts deals out the thresholds, so that a part full of common values gets a
low one (or is not searched at all). A fingerprint is filed under its own value of every
part and looks up all values within the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandemrec.llm.bits import CHUNK, count_set_bits
from tandemrec.llm.components import connected_components
from tandemrec.llm.storage import stored

BITS = 64
#: Members of one bucket that a task compares at once; larger buckets are dealt out in pairs of blocks.
BLOCK = 50_000
#: Buckets up to this size are compared pair by pair, all buckets of a batch at once.
SMALL = 32
#: Estimated cost of one lookup, in comparisons of two fingerprints.
LOOKUP_COST = 200.0


def fingerprint_of(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint of one text as a signed 64-bit integer; a text without words gives 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=starts[1:])
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, n, CHUNK):
        to = min(n, at + CHUNK)
        set_bits += count_set_bits(np.fromiter(
            (xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in
             zip(starts[at:to].tolist(), (starts[at + size:to + size] - 1).tolist())), np.uint64, to - at))
    return int(np.packbits(2 * set_bits > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 5, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of ``docs``; a null text counts as empty."""
    def compute(batches):
        for batch in batches:
            marks = [fingerprint_of(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(marks, pa.int64())],
                                  ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


@dataclass(frozen=True)
class Part:
    """Bit positions that are searched together, and how many of them may differ (-1: not searched)."""
    bits: tuple[int, ...]
    threshold: int


def bit_counts(marks: DataFrame) -> np.ndarray:
    """64 x 64 matrix: how many fingerprints set both bits. Summed on the executors."""
    def count(batches):
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                x = bits_of(np.asarray(batch.column(0))[at:at + CHUNK]).astype(np.float32)
                total += (x.T @ x).astype(np.int64)
        yield pa.record_batch([pa.array(range(BITS * BITS), pa.int32()), pa.array(total.ravel())],
                              ["cell", "n"])

    cells = (marks.select("fingerprint").mapInArrow(count, "cell int, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(BITS * BITS, np.int64)
    out[cells["cell"]] = cells["n"]
    return out.reshape(BITS, BITS)


def bits_of(marks: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones for each fingerprint, bit 0 first."""
    return np.unpackbits(marks.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def group_bits(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` groups of nearly equal size, correlated bits together."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    tied = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(tied, 0)
    free, groups = list(range(BITS)), []
    for k in range(parts):
        size = -(-len(free) // (parts - k))
        group = [max(free, key=lambda b: (tied[b, free].max(), -b))]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: (tied[b, group].mean(), -b)))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def plan_search(both: np.ndarray, n: int, max_bits: int) -> list[Part]:
    """Parts and thresholds with the fewest estimated lookups and candidates.

    The chance that two fingerprints differ in a bit follows from how often it
    is set; over the bits of a part these chances give the share of pairs within
    each distance. Dynamic programming finds the cheapest thresholds that add
    up to ``max_bits - parts + 1``, for every number of parts.
    """
    share = np.diag(both) / max(n, 1)
    differ = 2 * share * (1 - share)
    best: tuple[float, list[Part]] | None = None
    for parts in range(2, max_bits + 2) if max_bits else [1]:
        groups = group_bits(both, n, parts)
        # cheapest[t]: cost and thresholds of the parts so far whose (threshold + 1) add up to t
        cheapest: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for group in groups:
            within = np.ones(1)
            for b in group:
                within = np.convolve(within, [1 - differ[b], differ[b]])
            costs, lookups = [0.0], 0
            for t in range(max_bits + 1):
                lookups += comb(len(group), t)
                costs.append(LOOKUP_COST * n * lookups + n * n * float(within[:t + 1].sum()))
            step: dict[int, tuple[float, tuple[int, ...]]] = {}
            for total, (cost, chosen) in cheapest.items():
                for t in range(min(max_bits + 1, max_bits + 1 - total) + 1):
                    option = (cost + costs[t], (*chosen, t - 1))
                    if total + t not in step or option < step[total + t]:
                        step[total + t] = option
            cheapest = step
        cost, chosen = cheapest[max_bits + 1]
        if best is None or cost < best[0]:
            best = cost, [Part(tuple(g), t) for g, t in zip(groups, chosen)]
    return [p for p in best[1] if p.threshold >= 0]


def part_values(marks: np.ndarray, part: Part) -> np.ndarray:
    out = np.zeros(len(marks), np.int64)
    for place, bit in enumerate(part.bits):
        out |= ((marks >> bit) & 1) << place
    return out


def file_and_look_up(marks: DataFrame, parts: list[Part], blocks: dict[tuple[int, int], int]) -> DataFrame:
    """Rows ``(part, value, block, home, fingerprint, node)`` for every value that a fingerprint is filed
    under (``home``) or looks up.

    ``blocks`` names the buckets to deal out, and into how many blocks: a member
    then goes to every pair of blocks that its own block is in.
    """
    def emit(batches):
        for batch in batches:
            mark, node = (np.asarray(batch.column(i)) for i in (0, 1))
            for k, part in enumerate(parts):
                own = part_values(mark, part)
                for t in range(part.threshold + 1):
                    for places in combinations(range(len(part.bits)), t):
                        value = own ^ sum(1 << p for p in places)
                        yield rows(k, value, np.zeros(len(value), np.int64), t == 0, mark, node)
                        for (part_no, hot), n in blocks.items():
                            if part_no == k and (at := np.flatnonzero(value == hot)).size:
                                mine = (mark[at] * 0x9E3779B97F4A7C1 >> 20) % n
                                for other in range(n):
                                    pair = np.minimum(mine, other) * n + np.maximum(mine, other) + 1
                                    yield rows(k, value[at], pair, t == 0, mark[at], node[at])

    def rows(part, value, block, home, mark, node):
        n = len(value)
        return pa.record_batch([pa.array(np.full(n, part, np.int32)), pa.array(value), pa.array(block),
                                pa.array(np.full(n, home)), pa.array(mark), pa.array(node)],
                               ["part", "value", "block", "home", "fingerprint", "node"])

    out = marks.select("fingerprint", "node").mapInArrow(
        emit, "part int, value long, block long, home boolean, fingerprint long, node long")
    for part_no, hot in blocks:  # these buckets are searched block by block only
        out = out.where(~((F.col("part") == part_no) & (F.col("value") == hot) & (F.col("block") == 0)))
    return out


def spanning_links(mark: np.ndarray, node: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join every group of one large bucket, one for each member at most.

    A member that has been reached is not compared again, so a bucket full of
    near copies takes about as many steps as it has members.
    """
    links, rest = [], np.arange(len(mark))
    while rest.size:
        queue, rest = [rest[0]], rest[1:]
        while queue and rest.size:
            at = queue.pop()
            near = np.bitwise_count((mark[rest] ^ mark[at]).view(np.uint64)) <= max_bits
            if near.any():
                found = rest[near]
                links.append((np.full(found.size, node[at]), node[found]))
                queue.extend(found.tolist())
                rest = rest[~near]
    return links


def bucket_links(key: np.ndarray, home: np.ndarray, mark: np.ndarray, node: np.ndarray,
                 max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links inside the buckets of equal, adjacent ``key`` rows."""
    first = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1)])
    size = np.diff(np.r_[first, len(key)])
    links = []
    left = np.repeat(first + size, size) - np.arange(len(key)) - 1  # members after this one
    at = np.flatnonzero((np.repeat(size, size) <= SMALL) & (left > 0))
    step = 1
    while at.size:
        to = at + step
        near = (home[at] | home[to]) & (np.bitwise_count((mark[at] ^ mark[to]).view(np.uint64)) <= max_bits)
        links.append((node[at[near]], node[to[near]]))
        step += 1
        at = at[left[at] >= step]
    for a, n in zip(first[size > SMALL], size[size > SMALL]):
        links += spanning_links(mark[a:a + n], node[a:a + n], max_bits)
    if not links:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*links))


def near_links(marks: DataFrame, max_bits: int, block: int = BLOCK) -> DataFrame:
    """``(src, dst)`` node pairs that join all fingerprints within ``max_bits`` of each other.

    ``marks`` has distinct rows ``(fingerprint, node)``. Every returned pair is
    within ``max_bits``; within a large bucket only as many pairs come out as its
    groups need to hang together.
    """
    n = marks.count()
    if not n:
        return marks.select(F.col("node").alias("src"), F.col("node").alias("dst"))
    parts = plan_search(bit_counts(marks), n, max_bits)
    sizes = file_and_look_up(marks, parts, {}).groupBy("part", "value").count()
    blocks = {(r["part"], r["value"]): -(-r["count"] // block)
              for r in sizes.where(F.col("count") > block).toLocalIterator()}

    def compare(batches):
        kept = None
        for batch in batches:
            now = [np.stack([np.asarray(batch.column(i)).astype(np.int64) for i in range(3)], axis=1),
                   *(batch.column(i).to_numpy(zero_copy_only=False) for i in (3, 4, 5))]
            if kept is not None:
                now = [np.concatenate(x) for x in zip(kept, now)]
            if not len(now[0]):
                continue
            last = int(np.flatnonzero(np.r_[True, (now[0][1:] != now[0][:-1]).any(axis=1)])[-1])
            kept = [x[last:] for x in now]
            if last:
                yield table(bucket_links(*(x[:last] for x in now), max_bits))
        if kept is not None and len(kept[0]):
            yield table(bucket_links(*kept, max_bits))

    def table(links):
        return pa.record_batch([pa.array(x) for x in links], ["src", "dst"])

    keys = ["part", "value", "block"]
    return (file_and_look_up(marks, parts, blocks).repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(compare, "src long, dst long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, max_bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """Group near-duplicate documents: ``(doc_id, fingerprint, component_id)``, one row per row of ``docs``.

    ``fingerprint`` is the 64-bit value as 16 lowercase hex digits, and
    ``component_id`` the least document id that can be reached over links, the
    document itself included. Texts without words (null and empty ones too) have
    fingerprint 0 and are linked like any other. Rows that repeat an id each get
    a row; an empty table gives an empty result; other columns are ignored.
    """
    marks = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    nodes = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null")
    nodes = stored(nodes, "distinct-fingerprints")
    groups = connected_components(near_links(nodes, max_bits, block))
    named = (nodes.join(groups, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (marks.join(named, "fingerprint", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
