import random

from tandemrec.llm.periodic_runs import periodic_runs


def slow_runs(words, min_length):
    """All runs by comparing every word with every other one."""
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(min_length, 2 * q):
                found.setdefault((i, j + q - i), q)  # smaller periods come first
            i = j + 1
    return sorted((start, q, length) for (start, length), q in found.items())


def slow_kept(words, runs):
    gone = {i for start, q, length in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping(rng, n, letters):
    words = []
    while len(words) < n:
        part = rng.choices(letters, k=rng.randint(1, 40))
        words += (part * rng.randint(1, 6))[:rng.randint(1, 200)]
    return words


def test_runs_match_brute_force(spark, documents):
    rng = random.Random(5)
    texts = [looping(rng, rng.randint(0, 400), rng.choice(["ab", "abcd", "abcdefghijklmnopqrstuvwxyz"])) for _ in range(250)]
    texts += [["a"] * n for n in (1, 11, 12, 13, 1000)] + [["a", "b"] * 300 + ["c"] + ["a", "b"] * 300] * 2
    for min_length in (12, 1, 5):
        got = periodic_runs(documents(*enumerate(map(" ".join, texts))), min_length).orderBy("doc_id").collect()
        assert len(got) == len(texts)
        for words, row in zip(texts, got):
            runs = slow_runs(words, min_length)
            assert [tuple(r) for r in row.runs] == runs
            assert (row.n_words, row.kept) == (len(words), slow_kept(words, runs))


def test_long_text_is_solved_in_several_tiles(documents):
    part = [str(i) for i in range(9000)]
    (row,) = periodic_runs(documents((1, " ".join(["x", *part, *part, *part[:500], "y"])))).collect()
    assert [tuple(r) for r in row.runs] == [(1, 9000, 18500)]
    assert row.kept == " ".join(["x", *part, "y"])


def test_odd_rows(documents):
    assert periodic_runs(documents()).collect() == []
    loop = "\u00e9\u00a0\u00e9\t" * 12  # a no-break space parts no words
    got = periodic_runs(documents((1, None), (1, ""), (1, " \r\n\x0b"), (None, loop), (2, loop), (2, loop))).collect()
    assert sorted((r.n_words, r.kept, len(r.runs)) for r in got) == [(0, "", 0)] * 3 + [(12, "\u00e9\u00a0\u00e9", 1)] * 3
