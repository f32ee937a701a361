import random

import numpy as np
import xxhash

from tandemrec.llm import near_duplicates as nd
from tandemrec.llm.components import connected_components


def slow_fingerprint(text, size):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(marks, max_bits):
    root = {i: i for i in marks}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    ids = sorted(marks)
    for i in ids:
        for j in ids:
            if j < i and (marks[i] ^ marks[j]).bit_count() <= max_bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def edited_copies(rng, bases, copies):
    words = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(bases):
        base = rng.choices(words, k=rng.randint(1, 80))
        for _ in range(rng.randint(1, copies)):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    return texts


def test_groups_match_brute_force(spark, documents):
    rng = random.Random(5)
    texts = [None, "", " \t ", "One", "one", "Été a b c d", "x " * 3000, *edited_copies(rng, 60, 8)]
    rng.shuffle(texts)
    rows = [(3 * i + 1, t) for i, t in enumerate(texts)]
    want = {i: slow_fingerprint(t, 4) for i, t in rows}
    for block in (nd.BLOCK, 7):
        got = nd.near_duplicates(documents(*rows), 4, 4, block=block).collect()
        assert {r.doc_id: int(r.fingerprint, 16) for r in got} == want
        assert {r.doc_id: r.component_id for r in got} == slow_groups(want, 4)


def test_links_join_dense_and_sparse_fingerprints(spark):
    rng = np.random.default_rng(3)
    centre = rng.integers(-2**62, 2**62, 12)
    dense = [int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centre[:2] for a, b in rng.integers(0, 62, (150, 2))]
    marks = sorted({*map(int, centre), *dense, *map(int, rng.integers(-2**62, 2**62, 200)), 0, -1})
    table = spark.createDataFrame([(m, i) for i, m in enumerate(marks)], "fingerprint long, node long")
    want = slow_groups({i: m & (2**64 - 1) for i, m in enumerate(marks)}, 3)
    for block in (nd.BLOCK, 20):
        links = nd.near_links(table, 3, block)
        got = {r.node: r.component for r in connected_components(links).collect()}
        assert {i: got.get(i, i) for i in want} == want


def test_thresholds_cover_the_distance():
    rng = np.random.default_rng(0)
    bits = (rng.random((5000, 64)) < np.linspace(0.02, 0.5, 64)).astype(np.int64)
    for max_bits in (0, 3, 4, 7):
        for n in (1000, 10**7, 10**10):
            both = (bits.T @ bits) * (n / 5000)
            parts = nd.plan_search(both, n, max_bits)
            assert sum(p.threshold + 1 for p in parts) == max_bits + 1
            assert len({b for p in parts for b in p.bits}) == sum(len(p.bits) for p in parts)


def test_long_chains_and_loops_are_one_component(spark):
    edges = [(i, i + 1) for i in range(300)] + [(500, 500), (700, 650), (650, 700)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {**{i: 0 for i in range(301)}, 650: 650, 700: 650}


def test_empty_table_and_clashing_columns(spark, documents):
    assert nd.near_duplicates(documents(), 4, 4).collect() == []
    from pyspark.sql import functions as F
    df = documents((2, "a b"), (1, "a b"), (1, "a b")).withColumns({"fingerprint": F.lit(1), "node": F.lit("x")})
    assert {(r.doc_id, r.component_id) for r in nd.near_duplicates(df).collect()} == {(1, 1), (2, 1)}
