import random

from pyspark.sql import functions as F

from tandemrec.llm.fingerprints import BITS, fingerprint_of, fingerprint_texts, likeness, near_fingerprints


def test_likeness_follows_the_share_of_equal_text(spark, documents):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(3000)]
    base = rng.choices(words, k=400)
    texts = [" ".join(base[:n] + rng.choices(words, k=400 - n)) for n in (400, 360, 200, 0)] + [None, "", "  "]
    marks = fingerprint_texts(documents(*enumerate(texts)), ["text"], ["doc_id"]).orderBy("doc_id").collect()
    first = F.lit(marks[0].text_fingerprint)
    near = [spark.range(1).select(likeness(first, F.lit(m.text_fingerprint))).first()[0] for m in marks[:4]]
    assert near[0] == 1 and near[0] > near[1] > near[2] > near[3] and abs(near[3] - 0.5) < 0.2
    assert {m.text_fingerprint for m in marks[4:]} == {"0" * (BITS // 4)}


def test_tables_find_all_near_fingerprints(spark):
    rng = random.Random(2)
    bases = [rng.getrandbits(BITS) for _ in range(20)]
    marks = {fingerprint_of(b"a b c"), *(f"{b ^ sum({1 << rng.randrange(BITS) for _ in range(rng.randint(0, 6))}):032x}" for b in bases for _ in range(10))}
    table = spark.createDataFrame([(m,) for m in marks] + [(None,)], "fingerprint string")
    for radius, spare in ((3, 1), (4, 2)):
        got = {(r.query, r.fingerprint, r.bits) for r in near_fingerprints(table, table, radius, spare).collect()}
        assert got == {(a, b, n) for a in marks for b in marks if (n := (int(a, 16) ^ int(b, 16)).bit_count()) <= radius}
