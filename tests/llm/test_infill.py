"""Fill-in-the-middle against a plain version that follows the definition text by text."""

import hashlib
from collections import Counter

import pytest

from sensorlens.llm import infill
from tests.llm.texts import made_up_documents, made_up_rows, no_documents


def plain_version(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text
    low, high = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h4 % 100 < 20:
        return doc_id, len(text), "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(text), "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_rows():
    """Made-up texts that imitate markers, or hold parts of them, beside the shared ones."""
    texts = ["<P>", "a <S> b", "<M", "<", "P><S", "<<SS>>" * 9, "\0 \n", "é", "🙂<M🙂>", "<P" * 50]
    return [(r[0], r[1]) for r in made_up_rows()] + [(1000 + i, t) for i, t in enumerate(texts * 5)]


@pytest.mark.parametrize("cut_bytes", [infill.CUT_BYTES, 37])
def test_equals_plain_version_and_can_be_undone(spark, monkeypatch, cut_bytes):
    monkeypatch.setattr(infill, "CUT_BYTES", cut_bytes)
    rows = odd_rows()
    made = infill.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"))
    found = made.withColumn("restored", infill.restored_text("form", "output")).collect()
    assert Counter(tuple(r)[:6] for r in found) == Counter(plain_version(*r) for r in rows)
    assert Counter((r.id, r.restored) for r in found) == Counter((i, t or "") for i, t in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_extra_columns_and_empty_tables(spark):
    assert infill.fill_in_middle(made_up_documents(spark)).count() == len(made_up_rows())
    assert infill.fill_in_middle(no_documents(spark)).count() == 0


def test_markers_that_could_be_misread_are_refused(spark):
    with pytest.raises(ValueError):
        infill.fill_in_middle(no_documents(spark), markers=("|P|", "<S>", "<M>"))
