"""Near-duplicate documents by the likeness of their shingle sets, found along chosen paths.

A document is the set of its word shingles. For a number of hash functions its
least hash, a minwise token, is known; two sets share such a token as often as they
share shingles. A tree deals documents out by one of their tokens, and large nodes
by further tokens that the path picks, one and a quarter a level for a likeness
of 0.8: two documents that are so alike stay together in one branch
at least, on average. Small nodes are compared exhaustively. Trees start from different tokens,
so what one of them parts another one finds.

Every link is confirmed on the full sets. As only groups are asked for, a document of a
small node that has been reached is not compared again. In a node too large for one task all members are held against one
of them, which links a crowd of near copies in as many steps as it has members; the node is
dealt out further unless that joined it up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandemrec.llm.components import connected_components
from tandemrec.llm.storage import stored

#: Minwise tokens of a document. The first ``trees`` of them start the trees.
TOKENS = 64
TREES = 8
#: Nodes of up to so many documents are compared exhaustively, each by one task.
SMALL = 4096
#: Levels after which a node is compared exhaustively at any size; tokens have long parted all but equal sets by then.
LEVELS = 40
#: Shingles hashed at once.
CHUNK = 1 << 14
_random = np.random.default_rng(7)
MASKS, FACTORS = (_random.integers(0, 1 << 63, (TOKENS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(2))


def shingle_set(words: list[bytes], size: int) -> np.ndarray:
    """Hashes of the distinct shingles, in order; fewer words than ``size`` are one shingle, none are an empty set."""
    if not words:
        return np.zeros(0, np.uint64)
    size = min(size, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:len(words) - size] + 1].tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b]) for a, b in zip(starts, ends[size - 1:].tolist())), np.uint64, len(starts))
    hashes.sort()
    return hashes[np.r_[True, hashes[1:] != hashes[:-1]]]


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """For each hash function the least value that a shingle of the set takes, as 32 bits."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), CHUNK):
        np.minimum(least, ((shingles[at:at + CHUNK] ^ MASKS) * FACTORS).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def shingled(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``docs`` (row, doc_id, text) with the size, a digest and the tokens of every shingle set."""
    def compute(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [b" ".join((t.as_py() or b"").lower().split()) for t in part.column(2)]
                sets = [shingle_set(t.split(b" ") if t else [], shingle_words) for t in texts]
                tokens = np.concatenate([np.zeros(0, np.int32), *[minwise_tokens(s) for s in sets]])
                digests = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets]
                yield pa.record_batch([
                    part.column(0), part.column(1), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(range(0, len(tokens) + 1, TOKENS), pa.int32()), pa.array(tokens)),
                    pa.array(texts, pa.binary())], ["row", "doc_id", "n_shingles", "digest", "tokens", "words"])

    return docs.mapInArrow(compute, "row long, doc_id long, n_shingles long, digest long, tokens array<int>, words binary")


def alike(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (src, dst) whose full sets share ``percent`` of their union or more."""
    def confirm(batches):
        for batch in batches:
            keep, last, first = [], None, None
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if a != last:
                    last, first = a, shingle_set(a.split(b" "), shingle_words)
                second = shingle_set(b.split(b" "), shingle_words)
                both = len(np.intersect1d(first, second, assume_unique=True))
                keep.append(100 * both >= percent * (len(first) + len(second) - both))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    a, b = (texts.select(F.col("row").alias(c), F.col("words").alias(f"{c}_words")) for c in ("src", "dst"))
    return pairs.distinct().join(b, "dst").join(a, "src").select("src", "dst", "src_words", "dst_words").mapInArrow(confirm, "src long, dst long")


def children(members: DataFrame, percent: int) -> DataFrame:
    """Deal ``members`` (path, node, tokens) out by the tokens that their path picks: 100 / ``percent`` of them on average."""
    picked = lambda k: F.pmod(F.xxhash64("path", F.lit(k)), F.lit(TOKENS)).cast("int")
    more = F.pmod(F.xxhash64("path", F.lit(0)), F.lit(10_000)) < F.lit(1_000_000 // percent - 10_000)
    picks = F.when(more, F.array(picked(1), picked(2))).otherwise(F.array(picked(1)))
    return (members.select("path", "node", "tokens", F.explode(picks).alias("pick"))
            .select(F.xxhash64("path", "pick", F.get("tokens", F.col("pick"))).alias("path"), "node").distinct())


def likely(first: np.ndarray, second: np.ndarray, percent: int) -> np.ndarray:
    """Whether tokens agree so often that the sets may be alike; five standard deviations are allowed for."""
    share = percent / 100
    return (first == second).sum(axis=-1) >= TOKENS * share - 5 * np.sqrt(TOKENS * share * (1 - share))


def star_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Each member of a node with the node's centre, where they may be alike."""
    def compare(batches):
        for batch in batches:
            mine, centre = (batch.column(c).flatten().to_numpy().reshape(-1, TOKENS) for c in ("tokens", "centre_tokens"))
            yield batch.select(["src", "dst"]).filter(pa.array(likely(mine, centre, percent)))

    return members.select(F.col("centre").alias("src"), F.col("node").alias("dst"), "tokens", "centre_tokens").mapInArrow(
        compare, "src long, dst long")


def grouped(batches):
    """Tables of complete groups, as ``(table, edges)``, from rows sorted by their first column."""
    kept = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if kept is None else [*kept.to_batches(), batch])
        if not len(table):
            continue
        path = table.column(0).to_numpy()
        edges = np.flatnonzero(np.r_[True, path[1:] != path[:-1]]).tolist()
        if edges[-1]:
            yield table.slice(0, edges[-1]), edges
        kept = table.slice(edges[-1])
    if kept is not None:
        yield kept, [0, len(kept)]


def token_rows(table: pa.Table) -> np.ndarray:
    return table.column("tokens").combine_chunks().flatten().to_numpy().reshape(-1, TOKENS)


def hopeful(members: DataFrame, percent: int) -> DataFrame:
    """Those of the ``members`` that may be like another one of their node, by their tokens."""
    def compare(batches):
        for table, edges in grouped(batches):
            tokens, keep = token_rows(table), np.zeros(len(table), bool)
            for a, b in zip(edges, edges[1:]):
                for k in range(a, b - 1):
                    near = likely(tokens[k + 1:b], tokens[k], percent)
                    keep[k + 1:b] |= near
                    keep[k] |= near.any()
            yield from table.filter(pa.array(keep)).to_batches()

    return (members.select("path", "node", "tokens").repartition("path").sortWithinPartitions("path")
            .mapInArrow(compare, "path long, node long, tokens array<int>"))


def spanning_links(sets: list[np.ndarray], tokens: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join every group of a node, one for each member at most. Members not reached yet are compared with all that are."""
    size = np.array([len(s) for s in sets])
    start = np.r_[0, np.cumsum(size)]
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    mine = np.zeros(shingle.max() + 1, np.int64)
    links, rest = [], np.arange(len(sets))
    while rest.size:
        queue, rest = [rest[0]], rest[1:]
        while queue and rest.size:
            at = queue.pop()
            some = rest[likely(tokens[rest], tokens[at], percent)]
            if not some.size:
                continue
            own = shingle[start[at]:start[at + 1]]
            mine[own] = 1
            ends = np.cumsum(size[some])
            places = np.arange(ends[-1]) + np.repeat(start[some] - ends + size[some], size[some])
            both = np.add.reduceat(mine[shingle[places]], ends - size[some])
            mine[own] = 0
            found = some[100 * both >= percent * (size[some] + size[at] - both)]
            links += [(at, other) for other in found.tolist()]
            queue += found.tolist()
            rest = rest[~np.isin(rest, found)]
    return links


def node_links(members: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``(src, dst)`` links that join all groups within the nodes of ``members`` (path, node, tokens)."""
    def compare(batches):
        for table, edges in grouped(batches):
            node, tokens = table.column("node").to_pylist(), token_rows(table)
            for a, b in zip(edges, edges[1:]):
                sets = [shingle_set(t.split(b" "), shingle_words) for t in table.column("words").slice(a, b - a).to_pylist()]
                links = [(node[a + x], node[a + y]) for x, y in spanning_links(sets, tokens[a:b], percent)]
                src, dst = zip(*links) if links else ((), ())
                yield pa.record_batch([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    found = stored(hopeful(members, percent), "hopeful").join(texts.withColumnRenamed("row", "node"), "node")
    return (found.select("path", "node", "tokens", "words").repartition("path").sortWithinPartitions("path")
            .mapInArrow(compare, "src long, dst long"))


def set_links(nodes: DataFrame, texts: DataFrame, shingle_words: int, percent: int, trees: int = TREES, small: int = SMALL) -> DataFrame:
    """``(node, component)`` of all ``nodes`` (node, tokens) that are linked with others."""
    start = F.posexplode(F.slice("tokens", 1, trees)).alias("tree", "token")
    members = nodes.select("node", start).select(F.xxhash64("tree", "token").alias("path"), "node")
    links = None
    for level in range(LEVELS + 1):
        members = stored(members, "members")
        centre = F.min(F.struct(F.xxhash64("path", "node"), "node"))["node"].alias("centre")
        sizes = stored(members.groupBy("path").agg(F.count("*").alias("size"), centre).where("size > 1"), "sizes")
        few = F.col("size") <= small if level < LEVELS else F.lit(True)
        found = node_links(members.join(sizes.where(few), "path").join(nodes, "node"), texts, shingle_words, percent)
        links = stored(found if links is None else links.unionByName(found), "links")
        large = sizes.where(~few)
        if large.isEmpty():
            return connected_components(links)
        centres = large.join(nodes.select(F.col("node").alias("centre"), F.col("tokens").alias("centre_tokens")), "centre")
        rows = members.join(centres, "path").where("node != centre").join(nodes, "node")
        links = stored(links.unionByName(alike(star_pairs(rows, percent), texts, shingle_words, percent)), "links")
        # What hangs together as a whole needs no further search.
        named = (members.join(large, "path").join(connected_components(links), "node", "left")
                 .select("path", "node", F.coalesce("component", "node").alias("component")))
        mixed = named.groupBy("path").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
        members = children(named.join(mixed, "path").join(nodes, "node"), percent)


def similar_sets(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                 trees: int = TREES, small: int = SMALL) -> DataFrame:
    """Group documents by likeness: ``(doc_id, n_shingles, component_id)``, one row per row of ``docs``.

    Documents are linked when their shingle sets share ``percent`` of their union or more; words are lower-cased
    (A-Z only). ``component_id`` is the least id that links reach, the document's own included. A text
    without words (null and empty ones too) has no shingles and is linked with nothing. Rows that repeat an id each get
    a row; a row without an id can link others. An empty table gives an empty result; other columns are ignored. Two
    documents just alike enough are missed by one in 5 ** ``trees`` where nodes are small.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("binary").alias("text"))
    sets = stored(shingled(rows, shingle_words), "shingle-sets", compression="zstd")
    firsts = stored(sets.where("n_shingles > 0").groupBy("digest").agg(F.min("row").alias("node")), "distinct-sets")
    nodes = stored(firsts.select("node").join(sets.select(F.col("row").alias("node"), "tokens"), "node"), "tokens")
    components = set_links(nodes, sets.select("row", "words"), shingle_words, percent, trees, small)
    groups = firsts.join(components, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(-1 - F.col("row"))
    named = stored(sets.select("row", "doc_id", "n_shingles", "digest").join(groups, "digest", "left")
                   .select("doc_id", "n_shingles", own.alias("component")), "named-sets")
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "component").select("doc_id", "n_shingles", "component_id")
