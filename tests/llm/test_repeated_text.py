import random
from collections import Counter

from tandemrec.llm.repeated_text import without_repeats
from tandemrec.llm.suffixes import common_prefixes, suffix_order


def test_suffix_order_matches_plain_sorting():
    rng = random.Random(1)
    for _ in range(3000):
        s = [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 30))]
        order = suffix_order(s)
        assert order == sorted(range(len(s)), key=lambda i: s[i:])
        for k, size in enumerate(common_prefixes(s, order)):
            a, b = (s[order[k - 1]:], s[order[k]:]) if k else ([], [])
            assert size == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def slow_removal(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = {j for i in range(len(t) - length + 1) if seen[t[i:i + length]] > 1 for j in range(i, i + length)}
        runs = sum(j - 1 not in gone for j in gone)
        yield len(t), len(gone), runs, bytes(c for j, c in enumerate(t) if j not in gone)


def test_removal_matches_brute_force(spark, documents):
    rng = random.Random(7)

    def text(n):
        return "".join(rng.choices("abcdé", k=n))
    passages = [text(rng.randint(60, 400)) for _ in range(12)]
    texts = [None, "", "short", "x" * 600, "ab" * 300, passages[0], passages[0], passages[1] * 3]
    for _ in range(150):
        t = "".join(rng.choice([text(rng.randint(0, 90)), rng.choice(passages), rng.choice(passages)[rng.randint(0, 50):]]) for _ in range(rng.randint(1, 5)))
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(t) + 1)
            t = t[:at] + rng.choice("xyz") + t[at + rng.randint(0, 1):]
        texts.append(t)
    for length, crowd in ((100, 4096), (200, 4096), (100, 6), (200, 0)):
        got = without_repeats(documents(*enumerate(texts)), length, crowd=crowd).orderBy("doc_id").collect()
        assert [(r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in got] == list(slow_removal(texts, length))


def test_one_boilerplate_in_many_texts(documents):
    rng = random.Random(3)
    notice = "".join(rng.choices("abcdefgh ", k=230))
    texts = ["".join(rng.choices("ijklmnop ", k=300)) + notice + "".join(rng.choices("ijklmnop ", k=300)) for _ in range(60)]
    got = without_repeats(documents(*enumerate(texts)), 200, crowd=20).orderBy("doc_id").collect()
    assert [(r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in got] == list(slow_removal(texts, 200))


def test_repeated_rows_and_empty_table(documents):
    assert without_repeats(documents()).collect() == []
    got = without_repeats(documents((1, "ab" * 20 + "c" * 199), (1, "é" * 150), (1, "é" * 150), (None, None))).collect()
    assert sorted(len(r.kept) for r in got) == [0, 0, 0, 239]
