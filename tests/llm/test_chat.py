import hashlib
import random

from tandemrec.llm.chat import format_conversations, read_back

SCHEMA = "conv_id long, turn double, role string, text string"


def test_every_text_survives_the_template(spark):
    # Conversations made up for the test, full of the template's own control strings.
    rng = random.Random(3)
    parts = ["[INST]", "[/INST]", "</s>", "\\", "\n", "ok", " ", "é🎉", "[INS", "<s", "$1"]
    rows = [(c, float(t), rng.choice(["user", "assistant", "system", "a b\n%"]), "".join(rng.choices(parts, k=rng.randint(0, 12))))
            for c in range(60) for t in range(rng.randint(1, 9))]
    rows += [(99, None, None, None), (99, 1.0, "assistant", None), (99, 1.0, "assistant", None), (None, 0.0, "user", "no id")]
    shuffled = rng.sample(rows, len(rows))
    got = {r.conv_id: r for r in read_back(format_conversations(spark.createDataFrame(shuffled, SCHEMA))).collect()}
    assert len(got) == len({r[0] for r in rows})
    for conv, found in got.items():
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        learned = "".join(t for r, t in turns if r == "assistant")
        assert found.n_turns == len(turns)
        assert found.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (found.loss_chars, found.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_neighbours_of_one_role_share_a_block(spark):
    # Made up for the test.
    turns = spark.createDataFrame([(1, 0.0, "user", "a"), (1, 1.0, "user", "b"), (1, 2.0, "assistant", "c")], SCHEMA)
    row = format_conversations(turns).first()
    assert row.formatted == "[INST]user\na\n[/INST]b\n</s>[INST]assistant\nc\n</s>"
    assert [row.formatted[s.start - 1:s.start - 1 + s.length] for s in row.loss_spans] == ["c"]


def test_empty_table(spark):
    assert read_back(format_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
