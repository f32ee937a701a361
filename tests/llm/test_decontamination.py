import random
import re

from tandemrec.llm.decontamination import benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow_hits(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        parts = words(passage)
        size = min(window, len(parts))
        windows = {tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1 if size else 0):
            if tuple(doc[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(doc), len(hit), sorted(found)


def test_hits_match_brute_force(spark, documents):
    rng = random.Random(2)
    vocabulary = ["a", "B", "été", "x1", "the", "of"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", "-", ", ", "\n"]) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 2, 3, 6, 9]))) for i in range(2, 14)] + [(1, None), (14, "...")]
    items = [(i, t) for i, t in items if len(words(t)) != 1] + [(30, "lone")]
    docs = [(i, text(rng.randint(0, 60))) for i in range(80)] + [(100, None), (101, ""), (102, "LONE wolf " * 500), (100, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for pass_bytes in (1 << 20, 20):
        got = benchmark_hits(documents(*docs), benchmark, window=5, pass_bytes=pass_bytes).collect()
        assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got) == sorted(
            (i, *slow_hits(t, items, 5)) for i, t in docs)
        for r in got:
            assert r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words)
            assert sum(s.end - s.start for s in r.spans) == r.n_hit


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_hits(documents(), none).collect() == []
    assert [r.n_hit for r in benchmark_hits(documents((1, "a b c")), none).collect()] == [0]
