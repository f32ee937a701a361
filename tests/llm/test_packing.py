import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tandemrec.llm.packing import pack_documents, plan_sequences


def test_pieces_hold_all_tokens_and_sequences_have_no_gaps(spark, documents):
    rng = random.Random(1)
    odd = [None, "", "<|endoftext|> a<|endoftext|>", "  \n\n x", "Été 日本語 🎉 don't", "a" * 5000, "x 　y\r\n\t "]
    texts = odd + ["".join(rng.choice(["the ", "of", "\n", "ing", " 12", "!?"]) for _ in range(rng.choice([3, 30, 40, 300]))) for _ in range(80)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, texts[5])]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    capacity = 64
    packed = pack_documents(documents(*rows), capacity=capacity, with_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert len(r["ids"]) == r.length <= capacity
        assert r.ids_crc32 == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        by_doc[r.doc_id].append((r.piece, r.start, r["ids"]))
    for doc, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        copies = 2 if doc == 5 else 1
        found = sorted(by_doc[doc])[::copies]
        assert sum((part for _, _, part in found), []) == ids
        assert [p for p, _, _ in found] == list(range(-(-len(ids) // capacity)))
        assert all(len(part) == capacity for _, _, part in found[1:])
        assert [s for _, s, _ in found] == [sum(len(x) for _, _, x in found[:k]) for k in range(len(found))]
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(by_sequence) <= 1.1 * sum(r.length for r in packed) / capacity + 1


def test_plan_uses_every_piece_once_and_fills_well():
    rng = random.Random(4)
    for _ in range(30):
        counts = {rng.randint(1, 100): rng.randint(1, 10**rng.randint(0, 6)) for _ in range(rng.randint(1, 60))}
        used, bins = defaultdict(int), 0
        for run in plan_sequences(dict(counts), 100):
            assert run.first >= 0 and sum(s * n for s, n, _ in run.filled) == 100 - run.gap <= 100
            bins += run.bins
            for size, n, _ in run.filled:
                used[size] += n * run.bins
        assert used == counts
        large = sum(n for s, n in counts.items() if s > 50)
        assert bins <= 1.3 * max(large, sum(s * n for s, n in counts.items()) / 100) + 1


def test_empty_table(documents):
    assert pack_documents(documents()).collect() == []
