"""Scores of the neighbours of what each user liked, without a table of all (user, neighbour) pairs.

Every liked item brings up to a hundred neighbours, so a join of likes and neighbour lists
has far more rows than either. Here users are dealt into groups, and each group gets the
neighbour lists once: a task lays them out as arrays, then adds up the scores of a few
thousand users at a time and hands on only their best. A catalog whose lists are too large for
one task is split by neighbour, and the best of the parts are merged.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandemrec.functions.ordering import SCORE_DECIMALS, top_k_per_group

#: Groups of users unless there are fewer cores; history rows of a group; list entries that a task holds (8 bytes each); rows scored at a time.
GROUPS, GROUP_ROWS, LIST_ENTRIES, CHUNK = 24, 20_000_000, 100_000_000, 10_000
UNITS = 10 ** SCORE_DECIMALS


class NeighbourLists:
    """Neighbour lists as flat arrays: ``codes`` and ``values`` of item ``k`` of ``items`` start at ``starts[k]``."""

    def __init__(self, items: pa.Array, neighbours: list[pa.Array], values: list[np.ndarray], lengths: np.ndarray):
        self.items = items
        self.starts, self.lengths = np.cumsum(lengths) - lengths, lengths
        self.values = np.concatenate(values) if values else np.zeros(0, np.int32)
        found = pa.chunked_array([pc.unique(n) for n in neighbours], items.type).unique()
        self.targets = found.take(pc.sort_indices(found))  # so that codes compare like ids
        self.codes = np.empty(len(self.values), np.int32)
        at = 0
        for some in neighbours:
            self.codes[at:at + len(some)] = places(some, self.targets)
            at += len(some)


def places(ids, among) -> np.ndarray:
    """Where each of ``ids`` stands in ``among``; -1 if nowhere."""
    return pc.fill_null(pc.index_in(ids, value_set=among), -1).to_numpy(zero_copy_only=False)


def whole_users(batches, size: int):
    """Tables of about ``size`` rows in which no user is cut; the rows must come in order of users."""
    held, rows, enough = [], 0, size
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= enough:
            table = pa.Table.from_batches(held).combine_chunks()
            last = pc.index(table["user_id"], table["user_id"][-1]).as_py()
            if last:
                yield table.slice(0, last)
            held, rows = table.slice(last).to_batches(), rows - last
            enough = max(size, 2 * rows)
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def coded(batches, lists: NeighbourLists, size: int):
    """Batches of up to ``size`` rows with the places of their items: ``source`` among those with lists, ``code`` among neighbours.

    Each lookup goes through the whole catalog first, so as many rows are looked up at once as there are items.
    """
    for table in whole_users(batches, max(size, len(lists.targets))):
        found = {"user_id": table["user_id"], "source": places(table["item_id"], lists.items),
                 "code": places(table["item_id"], lists.targets), "liked": table["liked"]}
        yield from pa.table(found).to_batches(max_chunksize=size)


def best_neighbours(table: pa.Table, lists: NeighbourLists, top_k: int, combine: np.ufunc) -> list:
    """Users, items, scores and ranks of the best unseen neighbours of the users in ``table``, whose items are ``coded``."""
    users = table["user_id"].combine_chunks()
    begins = np.append(True, pc.not_equal(users[1:], users[:-1]).to_numpy(zero_copy_only=False).astype(bool))
    user, width = np.cumsum(begins) - 1, max(1, len(lists.targets))
    source, code = table["source"].to_numpy(), table["code"].to_numpy()
    liked = table["liked"].to_numpy().astype(bool) & (source >= 0)
    source, owner = source[liked], user[liked]
    lengths = lists.lengths[source]
    entry = np.repeat(lists.starts[source] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    pairs = np.repeat(owner * width, lengths) + lists.codes[entry]
    order = np.argsort(pairs)
    pairs = pairs[order]
    firsts = np.flatnonzero(np.diff(pairs, prepend=-1))
    scores = combine.reduceat(lists.values[entry[order]].astype(np.int64), firsts) if len(firsts) else np.zeros(0, np.int64)
    pairs = pairs[firsts]
    seen = (user * width + code)[code >= 0]
    at = np.searchsorted(pairs, seen)
    known = at < len(pairs)
    known[known] = pairs[at[known]] == seen[known]
    pairs, scores = np.delete(pairs, at[known]), np.delete(scores, at[known])
    owner = pairs // width
    order = np.lexsort((-scores, owner))  # stable: equal scores stay in order of items; owners are in order already
    rank = np.arange(len(owner)) - np.searchsorted(owner, np.arange(user[-1] + 1))[owner] + 1
    kept = rank <= top_k
    order, owner = order[kept], owner[kept]
    return [users.take(pa.array(np.flatnonzero(begins)[owner])), lists.targets.take(pa.array(pairs[order] - owner * width)),
            pa.array(scores[order] / UNITS), pa.array(rank[kept].astype(np.int32))]


def neighbour_scores(history: DataFrame, similarity: DataFrame, top_k: int, aggregation: str = "sum") -> DataFrame:
    """``(user_id, item_id, retrieval_score, rank)``: each user's ``top_k`` unseen neighbours by the sum or the largest of
    the similarities to what they liked, then item id.

    ``history`` has distinct (user_id, item_id) with ``positive_rows``; similarities lie between -1 and 1 and count to 9
    decimals. Both tables are read twice, as their sizes decide how the work is dealt.
    """
    cores = max(8, history.sparkSession.sparkContext.defaultParallelism)  # each group gets a copy of the lists
    groups = max(min(GROUPS, cores), -(-history.count() // GROUP_ROWS))
    parts = max(1, -(-similarity.count() // LIST_ENTRIES))
    types = {c: history.schema[c].dataType.simpleString() for c in ("user_id", "item_id")}
    part = F.pmod(F.xxhash64("similar_item_id"), F.lit(parts)).cast("int")
    entry = F.struct(F.col("similar_item_id").cast(types["item_id"]).alias("id"),
                     F.round(F.col("similarity") * UNITS).cast("int").alias("value"))
    lists = (similarity.dropna(subset=["item_id", "similar_item_id", "similarity"])
             .groupBy(part.alias("part"), F.col("item_id").cast(types["item_id"]).alias("item_id"))
             .agg(F.collect_list(entry).alias("entries")))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt_lists = lists.select("*", every(groups).alias("group")).select(
        (F.col("group") * parts + F.col("part")).alias("task"), F.lit(None).cast(types["user_id"]).alias("user_id"), "item_id",
        F.lit(None).cast("boolean").alias("liked"), F.col("entries.id").alias("neighbours"), F.col("entries.value").alias("values"))
    group = F.pmod(F.xxhash64("user_id"), F.lit(groups)).cast("int")
    dealt_users = history.select("*", every(parts).alias("part")).select(
        (group * parts + F.col("part")).alias("task"), "user_id", "item_id", (F.col("positive_rows") > 0).alias("liked"),
        F.lit(None).cast(f"array<{types['item_id']}>").alias("neighbours"), F.lit(None).cast("array<int>").alias("values"))
    combine = {"sum": np.add, "max": np.maximum}[aggregation]

    def score(batches):
        items, neighbours, values, lengths, rest = [], [], [], [], []
        for batch in batches:  # a task's lists come before its users
            n = batch["user_id"].null_count
            if n:
                head = batch.slice(0, n)
                items.append(head["item_id"])
                neighbours.append(head["neighbours"].flatten())
                values.append(head["values"].flatten().to_numpy())
                lengths.append(pc.list_value_length(head["neighbours"]).to_numpy())
            if n < batch.num_rows:
                rest = [batch.slice(n)]
                break
        if not items or not rest:
            return
        lists = NeighbourLists(pa.concat_arrays(items), neighbours, values, np.concatenate(lengths).astype(np.int64))
        del neighbours, values
        rows = (b.select(["user_id", "item_id", "liked"]) for b in chain(rest, batches))
        for table in whole_users(coded(rows, lists, CHUNK), CHUNK):
            yield pa.RecordBatch.from_arrays(best_neighbours(table, lists, top_k, combine), ["user_id", "item_id", "retrieval_score", "rank"])

    dealt = (dealt_lists.unionByName(dealt_users).repartitionById(groups * parts, F.col("task"))
             .sortWithinPartitions(F.col("user_id").asc_nulls_first()).drop("task"))
    best = dealt.mapInArrow(score, f"user_id {types['user_id']}, item_id {types['item_id']}, retrieval_score double, rank int")
    if parts == 1:
        return best
    return top_k_per_group(best.drop("rank"), ["user_id"], [F.col("retrieval_score").desc(), F.col("item_id").asc()], top_k)
