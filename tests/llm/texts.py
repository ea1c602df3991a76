"""Made-up documents for the tests of the text operators, odd rows included, and plain word splitting."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, row long, id string, text_hash string, slice string"


def words(text):
    return WORD.findall(text or "")


def made_up_rows():
    """(doc_id, text, source) and columns whose names operators might use themselves."""
    rng = random.Random(5)
    vocabulary = ["the", "of", "a"] * 20 + ["".join(rng.choices("abcdeéñ", k=rng.randint(2, 9))) for _ in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    texts = []
    for i in range(60):
        lines = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 30))) for _ in range(rng.randint(1, 6))]
        if i % 4 == 0:
            lines.insert(rng.randint(0, len(lines)), passage)
        texts.append("\n".join(lines))
    copy = texts[3]
    texts += [copy] * 5 + [copy + " end", copy.upper(), None, "", " \n\t", "one", "one two", "x " * 40]
    texts += [" ".join(rng.choices(vocabulary, k=30_000)), "a<|endoftext|>b  c\r\n\r\n d", "日本語 ΑΣ Σ é"]
    rows = [(i, t, f"host{i % 2}") for i, t in enumerate(texts)]
    rows += [(None, copy, None), (None, None, None), (3, copy, "host1"), (3, copy, "host1")]
    return [(*r, 7, "x", "y", "z") for r in rows]


def made_up_documents(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
