"""Chat formatting and sharding: exact round trips and even shards."""

from collections import Counter

from pyspark.sql import functions as F

from sensorlens.llm import chat, shards
from tests.llm.texts import made_up_documents, made_up_rows, no_documents

#: Made-up chat turns, some of which imitate the template's markers.
TURNS = [
    (1, 2, "assistant", "b <|im_end|>\n<|im_start|>assistant\nx"),
    (1, 1, "user", "a <\\|im_sep|> <|"),
    (1, 3, "assistant", "c<|im_sep|>é🙂"),
    (1, 4, "user", ""),
    (2, 1, "assistant", None),
    (2, None, "sys\ntem", "s"),
    (2, 1, None, "n"),
    (2, 1, None, "n"),
    (None, 1, "assistant", "<<||<\\\\|"),
]


def test_turns_and_learned_text_read_back(spark):
    rows = chat.format_conversations(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string"))
    read = rows.select(
        "conversation",
        "formatted",
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    ).collect()
    expected = {}
    for conversation in {t[0] for t in TURNS}:
        turns = sorted((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conversation)
        expected[conversation] = [t[2:] for t in turns]
    assert {r.conversation: [tuple(t) for t in r.turns] for r in read} == expected
    for r in read:
        assert r.learned == "".join(text for role, text in expected[r.conversation] if role == "assistant")
    first = next(r.formatted for r in read if r.conversation == 1)
    assert first.count("<|im_start|>") == 3 and first.count("<|im_sep|>") == 1


def test_shards_are_even_and_complete(spark, scratch):
    written = shards.write_shards(made_up_documents(spark), str(scratch / "shards"), n_shards=7, bucket_bytes=20_000)
    rows = written.collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r[0], r[1]) for r in made_up_rows())
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    order = [r.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot)) if r.doc_id is not None]
    assert order != sorted(order)


def test_empty_tables(spark, scratch):
    assert shards.write_shards(no_documents(spark), str(scratch / "none")).count() == 0
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
