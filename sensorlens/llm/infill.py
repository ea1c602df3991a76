"""Fill-in-the-middle: texts rearranged so that a model learns to write a missing middle.

A text is cut at two places into prefix, middle and suffix, and the middle moves to the
end, behind a marker. Two draws from a hash of the document's id place the cuts, two more
choose the form: "psm" (prefix, suffix, middle), "spm" (suffix, prefix, middle) or "plain",
the text as it was. Texts that hold a marker stay plain, so every text can be rebuilt.

Cutting is one pipeline of pyarrow.compute calls per batch: the units (code points) of all
texts form one list array, which is flattened with the index of each unit's text; a unit's
ordinal decides its role; the units of each role are rebuilt into lists and joined.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.llm.words import slices
from sensorlens.sources.tables import read_table

#: Markers before prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")
SEED = 1
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
#: Bytes of text cut at once, and code points of a longer text: a unit takes about 50 bytes of memory.
CUT_BYTES = 1 << 20


def units(texts: pa.Array) -> pa.ListArray:
    """The code points of each text. The units share the bytes of the texts."""
    texts = texts.cast(pa.string())
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2] or pa.py_buffer(b"")
    inside = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]
    starts = np.append(np.flatnonzero((inside & 0xC0) != 0x80) + ends[0], ends[-1]).astype(np.int32)
    flat = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data)
    return pa.ListArray.from_arrays(np.searchsorted(starts, ends).astype(np.int32), flat)


def cut(texts: pa.Array, low: pa.Array, high: pa.Array) -> list[pa.Array]:
    """Prefix, middle and suffix of each text, which end after `low`, `high` and all of its units."""
    lists = units(texts)
    flat, parent = lists.flatten(), pc.list_parent_indices(lists)
    first = pc.take(lists.offsets, parent).cast(pa.int64())
    ordinal = pc.subtract(pa.array(np.arange(len(flat)) + lists.offsets[0].as_py()), first)
    after_low = pc.greater_equal(ordinal, pc.take(low, parent))
    after_high = pc.greater_equal(ordinal, pc.take(high, parent))
    sizes = (low, pc.subtract(high, low), pc.subtract(pc.list_value_length(lists), high))
    out = []
    for role, size in zip((pc.invert(after_low), pc.xor(after_low, after_high), after_high), sizes, strict=True):
        ends = np.append(0, np.cumsum(size.to_numpy(zero_copy_only=False))).astype(np.int32)
        out.append(pc.binary_join(pa.ListArray.from_arrays(ends, flat.filter(role)), ""))
    return out


def cut_long(text: str, low: int, high: int) -> list[pa.Array]:
    """`cut` for one text of any length, a stretch at a time."""
    pieces = []
    for at in range(0, len(text), CUT_BYTES):
        stretch = text[at : at + CUT_BYTES]
        places = (pa.array([min(max(x - at, 0), len(stretch))]) for x in (low, high))
        pieces.append([x[0].as_py() for x in cut(pa.array([stretch]), *places)])
    return [pa.array(["".join(x)]) for x in zip(*pieces, strict=True)]


def fill_in_middle(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = SEED,
    plain_percent: int = PLAIN_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
    markers: Sequence[str] = MARKERS,
) -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, output) for each row; n counts code points.

    Null texts count as empty; empty texts stay plain. Rows with equal ids and texts, null ids
    included, get equal results. The two counts are null where the form is plain.
    """
    for marker in markers:
        if not marker or any(marker.endswith(marker[:k]) for k in range(1, len(marker))) or len(set(markers)) < 3:
            raise ValueError("markers must be different, not empty, and must not begin as they end")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    rows = documents.select(F.col(id_column).alias("id"), text.alias("text"), F.length(text).alias("n"), digest.alias("digest"))
    h1, h2, h3, h4 = (F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    marked = F.lit(False)
    for marker in markers:
        marked = marked | F.contains("text", F.lit(marker))
    form = (
        F.when((F.col("n") == 0) | marked | (h3 % 100 >= 100 - plain_percent), "plain")
        .when(h4 % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    places = [h % (F.col("n") + 1) for h in (h1, h2)]
    rows = rows.select(
        "id", "text", F.col("n").cast("long").alias("n"), form.alias("form"),
        F.least(*places).alias("low"), F.greatest(*places).alias("high"),
    )

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", CUT_BYTES):
                text, low, high, form = (part.column(c) for c in ("text", "low", "high", "form"))
                long = part.num_rows == 1 and part.column("n")[0].as_py() > CUT_BYTES
                prefix, middle, suffix = (
                    cut_long(text[0].as_py(), low[0].as_py(), high[0].as_py()) if long else cut(text, low, high)
                )
                p, s, m = markers
                psm = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, "")
                spm = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, "")
                plain = pc.equal(form, "plain")
                none = pa.scalar(None, pa.int64())
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": part.column("id"),
                        "n": part.column("n"),
                        "form": form,
                        "prefix_chars": pc.if_else(plain, none, low),
                        "middle_chars": pc.if_else(plain, none, pc.subtract(high, low)),
                        "output": pc.if_else(plain, text, pc.if_else(pc.equal(form, "psm"), psm, spm)),
                    }
                )

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        rearrange, f"id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored_text(form: Column | str, output: Column | str, markers: Sequence[str] = MARKERS) -> Column:
    """The text that `fill_in_middle` made an output from."""
    form, output = (F.col(x) if isinstance(x, str) else x for x in (form, output))
    at_markers = "|".join(rf"\Q{m}\E" for m in markers)
    # in an array of one, so that the output is split once
    pieces = F.array(F.split(output, at_markers, -1))
    psm = F.transform(pieces, lambda x: F.concat(x[1], x[3], x[2]))[0]
    spm = F.transform(pieces, lambda x: F.concat(x[2], x[3], x[1]))[0]
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digest of every document of the folder, and a digest of the text rebuilt from the output."""
    return fill_in_middle(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"),
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text("form", "output"), 256).alias("restored_sha256"),
    )
