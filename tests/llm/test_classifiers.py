"""Held-out accuracy of the learned operators on texts made up for the tests."""
import random

import numpy as np
from pyspark.sql import functions as F

from tandemrec.llm.language import codewords, predict_languages
from tandemrec.llm.quality import isotonic, score_quality
from tandemrec.llm.toxicity import score_toxicity, words_of

SYLLABLES = {"one": "ba de ki lo mu ra se ti", "two": "ßa öde üki flo pfu schra ste zti", "three": "ciao que lle gno zza sso tti pre"}
ODD = [(9001, None), (9002, ""), (9003, "12 34 !?"), (9004, "w " * 50_000), (9004, "w " * 50_000)]


def prose(rng, lang="one", n=None):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n or rng.randint(20, 120)))


def labels_of(spark, rows):
    return spark.createDataFrame(rows + [(9001, None), (5, 0), (5, 0)], "doc_id long, label int")


def test_quality_of_unseen_documents(spark, documents):
    rng = random.Random(1)
    spoil = [lambda t: " ".join(w + "***" for w in t.split()), lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", " | ")]
    good = [rng.random() < 0.7 for _ in range(600)]
    docs = [(i, prose(rng) + "." if g else rng.choice(spoil)(prose(rng))) for i, g in enumerate(good)]
    got = score_quality(documents(*docs, *ODD), labels_of(spark, [(i, int(g)) for i, g in enumerate(good) if i != 5]), F.col("doc_id") % 4 != 2).collect()
    assert len(got) == len(docs) + len(ODD) and all(0 <= r.score <= 1 for r in got)
    held = [(r.score >= 0.7) == good[r.doc_id] for r in got if r.doc_id < 600 and r.doc_id % 4 == 2]
    assert np.mean(held) > 0.95
    assert {r.score for r in score_quality(documents(*ODD), labels_of(spark, []).limit(0)).collect()} == {0.5}


def test_isotonic_levels_rise():
    assert isotonic(np.array([1, 1, 2, 1]), np.array([0, 1, 1, 1])).tolist() == [0, 2 / 3, 2 / 3, 1]


def test_toxicity_of_unseen_documents(spark, documents):
    rng = random.Random(2)
    toxic = [rng.random() < 0.2 for _ in range(900)]

    def insulted(text):
        words = text.split()
        for _ in range(1 + len(words) // 25):
            words.insert(rng.randrange(len(words) + 1), rng.choice(["vexor", "vexort", "grumpf"]) + rng.choice(["", "en", "ish"]))
        return " ".join(words)
    docs = [(i, insulted(prose(rng)) if t else prose(rng)) for i, t in enumerate(toxic)]
    got = score_toxicity(documents(*docs, *ODD), labels_of(spark, [(i, int(t)) for i, t in enumerate(toxic) if i != 5]), F.col("doc_id") % 5 != 0).collect()
    assert len(got) == len(docs) + len(ODD) and all(0 <= r.score <= 1 for r in got)
    held = [(r.score >= 0.5, toxic[r.doc_id]) for r in got if r.doc_id < 900 and r.doc_id % 5 == 0]
    assert np.mean([a == b for a, b in held]) > 0.95
    assert all(r.score < 0.5 for r in got if r.doc_id > 9000)


def test_insults_do_not_taint_words_that_begin_alike(spark, documents):
    rng = random.Random(4)
    toxic = [i % 4 == 0 for i in range(800)]
    # Made-up insults: one fixed word, and one stem with ever new endings.
    docs = [(i, f"{prose(rng, n=30)} {'vexort' if i % 8 else 'grumpf' + prose(rng, n=1)}" if t else prose(rng, n=31)) for i, t in enumerate(toxic)]
    unseen = [(9001, prose(rng, n=30) + " vexorium"), (9002, prose(rng, n=30) + " vexort"), (9003, prose(rng, n=30) + " grumpfzapzap")]
    got = {r.doc_id: r.score >= 0.5 for r in score_toxicity(documents(*docs, *unseen), labels_of(spark, [(i, int(t)) for i, t in enumerate(toxic) if i != 5])).collect()}
    assert [got[i] for i in (9001, 9002, 9003)] == [False, True, True]


def test_words_of_scripts_without_spaces():
    assert words_of("Ab ab1c, \u4f60\u597d\u5417 \u4f60") == {"ab", "c", "\u4f60\u597d", "\u597d\u5417", "\u4f60"}
    assert words_of(None) == words_of("12 _") == set()


def test_language_of_unseen_documents(spark, documents):
    rng = random.Random(3)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(300)]
    docs = [(i, prose(rng, lang), lang if i % 7 else None) for i, lang in enumerate(langs)]
    got = predict_languages(documents(*docs, *ODD), F.col("doc_id") % 3 != 1).collect()
    assert len(got) == len(docs) + len(ODD)
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in got if r.doc_id < 300 and r.doc_id % 3 == 1]) > 0.97
    assert [r.lang_pred for r in got if r.doc_id in (9001, 9002, 9003)] == ["und"] * 3
    assert {r.lang_pred for r in predict_languages(documents((1, "abc"), *ODD)).collect()} == {"und"}


def test_codewords_differ():
    for n in range(1, 40):
        assert len({tuple(word) for word in codewords(n)}) == n
