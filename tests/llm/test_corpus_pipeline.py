import corpus_pipeline


def test_packed_sequences_hold_their_tokens(spark, documents):
    packed = corpus_pipeline.pack(spark, documents((1, "one two three"), (2, "four " * 2000)), "").collect()
    assert {r.doc_id for r in packed} == {1, 2}
    assert all(len(r["ids"]) == r.length for r in packed)
