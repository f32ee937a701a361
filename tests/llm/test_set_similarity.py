import random

from tandemrec.llm.set_similarity import similar_sets


def slow_components(texts, size, percent):
    sets = []
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    least = list(range(len(texts)))
    for _ in texts:
        before = list(least)
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                    least[i] = least[j] = min(least[i], least[j])
        if before == least:
            return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, least))]


def variants(rng, n):
    """Texts that share a common passage, and near copies of some of them."""
    shared, texts = [f"c{i}" for i in range(40)], []
    while len(texts) < n:
        words = [rng.choice(["w", "W", "é"]) + str(rng.randint(0, 500)) for _ in range(rng.randint(1, 120))]
        if rng.random() < 0.5:
            words += shared
        for _ in range(rng.choice([1, 1, 2, 8])):
            texts.append(" ".join(words))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = f"x{rng.randint(0, 9)}"
    return texts


def test_matches_brute_force(documents):
    texts = [None, "", " \n", "one", "One", "one two three", "one two three four"] + variants(random.Random(2), 230)
    docs = documents(*enumerate(texts))
    want = slow_components(texts, 4, 80)
    assert len({c for *_, c in want}) < len(want) - 50
    assert sorted(map(tuple, similar_sets(docs, 4).collect())) == want
    assert sorted(map(tuple, similar_sets(docs, 4, trees=24, small=30).collect())) == want  # most nodes are dealt out further


def test_odd_rows(documents):
    assert similar_sets(documents()).collect() == []
    got = similar_sets(documents((7, "a b c"), (7, "x"), (None, "a b c"), (3, "A b  c"), (None, ""), (5, None), (5, None)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(7, 1, 3), (7, 1, 7), (None, 1, 3), (3, 1, 3), (None, 0, None), (5, 0, 5), (5, 0, 5)], key=str)
