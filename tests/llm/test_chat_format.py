"""Round trips of formatted chats; all turns are made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from tierlake.llm.chat_format import PART_TYPE, chat_digests, escape, format_chats, read_turns, text_part, unescape


def test_escape_is_reversible_and_hides_controls(spark):
    texts = ["", "\\", "<|end|>", "<\\|end|>", "\\\\<|", "[INST][/INST]", "</s><s>", "a<", "<<|", "\n\\n $1 \\$1"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"))
    for r in frame.withColumn("back", unescape(F.col("e"))).collect():
        assert r.back == r.t
        assert not any(c in r.e for c in ("<|", "[INST]", "[/INST]", "<s>", "</s>"))


def test_digests_of_whole_table(spark, odd_dir):
    turns = spark.read.parquet(f"{odd_dir}/conversations.parquet")
    chats = {}
    for r in turns.collect():
        key = (r.turn is not None, r.turn or 0, r.role or "", r.text or "")
        chats.setdefault(r.conv_id, []).append(key)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    rows = chat_digests(turns).collect()
    assert {r.conv_id for r in rows} == set(chats)
    for r in rows:
        said = [(role, text) for _, _, role, text in sorted(chats[r.conv_id])]
        loss = "".join(t for role, t in said if role == "assistant")
        assert r.n_turns == len(said)
        assert r.loss_chars == len(loss) and r.loss_sha256 == sha(loss)
        if len({k[:2] for k in chats[r.conv_id]}) == len(said):
            assert r.turns_sha256 == sha("".join(f"{a}\n{b}\n" for a, b in said))


def test_parts_become_placeholders(spark):
    parts = [("text", "see <|image|>", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None),
             ("audio", None, "b.wav", None, None, 2.5, None), ("document", None, "c.pdf", None, None, None, 3),
             (None, None, None, None, None, None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts, "x"), (1, 1, "assistant", None, "y")],
                                  f"conv_id long, turn long, role string, parts array<{PART_TYPE}>, formatted string")
    r = format_chats(turns).withColumn("back", read_turns(F.col("formatted"), F.col("mask"))).first()
    assert r.formatted == ("<|turn|>user<|says|>see <\\|image|><|part|><|image|><|part|><|audio|><|part|>"
                           "<|document|><|part|><|end|><|turn|>assistant<|says|><|end|>")
    assert [tuple(a) for a in r.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 63), ("document", "c.pdf", 3072)]
    assert r.attachment_tokens == 3138 and [t.loss for t in r.back] == [False, True]
    none = turns.limit(0)
    assert format_chats(none).count() == 0
    assert format_chats(none.withColumn("parts", text_part(F.col("role")))).count() == 0
