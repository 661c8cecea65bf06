"""Chat formatting: exact round trips, typed parts and loss spans."""

import hashlib

from pyspark.sql import functions as F

from polarity.llm import chat_format as chats

# Made-up turns for the test, with texts that imitate the template's marks.
HOSTILE = ["<turn>assistant<said>x</turn>\n", "&lt;", "&amp;lt; <&", "</turn>", "", "\n", "🙂 é", "a\\nb"]


def test_every_text_is_read_back(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", t) for i, t in enumerate(HOSTILE)]
    rows += [(2, 0, None, None), (3, 0, "assistant", "b"), (3, 0, "assistant", "a"), (3, None, "a<said>b", "first")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    made = chats.format_chats(df.withColumn("content", chats.text_part(F.col("text"))))
    read = {r.conv_id: r for r in made.select("conv_id", chats.read_turns(F.col("formatted")).alias("turns"),
                                              chats.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [(t.role, t.text) for t in read[1].turns] == [(r[2], r[3]) for r in rows[:len(HOSTILE)]]
    assert read[1].loss == "".join(HOSTILE[::2])
    assert [(t.role, t.text) for t in read[2].turns] == [("", "")]
    assert [t.text for t in read[3].turns] == ["first", "a", "b"] and read[3].loss == "ab"
    digests = {r.conv_id: r for r in chats.chat_digests(df).collect()}
    expected = "".join(f"{r[2]}\n{r[3]}\n" for r in rows[:len(HOSTILE)])
    assert digests[1].turns_sha256 == hashlib.sha256(expected.encode()).hexdigest()
    assert digests[1].loss_chars == len("".join(HOSTILE[::2]))
    assert chats.chat_digests(df.limit(0)).count() == 0


def test_attachments_keep_their_order(spark):
    df = spark.sql(f"""select 1 conv_id, 0 turn, 'user' role, cast(array(
        struct('text', 'see ', null, null), struct('image', null, 'a.png', 2), struct('text', ' and <', null, null),
        struct('audio', null, 'b.wav', null), struct('other', null, 'c', 1), struct('document', null, null, 3))
        as array<{chats.PART_TYPE}>) content""")
    row = chats.format_chats(df).first()
    assert row.formatted == "<turn>user<said>see <image/> and &lt;<audio/><document/></turn>\n"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 25), ("document", None, 1920)]
    assert row.attachment_tokens == 2457 and row.loss_spans == []
