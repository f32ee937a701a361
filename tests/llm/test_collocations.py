import random
import re
from collections import Counter, defaultdict

from tandemrec.llm.collocations import best_collocations, collocations


def slow_collocations(rows, min_count, percent):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        for p, a in f.items():
            if len(p) == 1 or a < min_count:
                continue
            if any(len(q) == 3 and c >= min_count and 100 * c >= percent * a and p in (q[:2], q[1:]) for q, c in f.items()):
                if len(p) == 2:
                    continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            yield lang, " ".join(p), a, f[p[:k]], f[p[k:]], n, score


def test_matches_brute_force(spark):
    rng = random.Random(3)
    letters = ["a", "B", "É", "d\x01", "e f", "g", "h", "i"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(letters) + rng.choice(["", " ", " ", " ", "\t", ", ", "\n", ". "])
                                                    for _ in range(rng.randint(0, 60)))) for _ in range(200)]
    rows += [("en", None), ("en", ""), ("xx", "...")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    for min_count in (3, 10):
        want = sorted(slow_collocations(rows, min_count, 50))
        got = collocations(docs.repartition(3), min_count)
        assert sorted(map(tuple, got.collect())) == want and want
        first = sorted(want, key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
        best = [tuple(r) for r in best_collocations(got, 5).orderBy("lang", "rank").select(*got.columns, "rank").collect()]
        assert best == [(*r, k + 1) for lang in ("de", "en", "und") for k, r in enumerate([r for r in first if r[0] == lang][:5])]


def test_large_counts_are_exact(spark):
    text = "x y " * 3000 + ". y x"
    got = collocations(spark.createDataFrame([("en", text)] * 40, "lang string, text string")).collect()
    assert sorted(map(tuple, got)) == sorted(slow_collocations([("en", text)] * 40, 10, 50))


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string, n int")).collect() == []
