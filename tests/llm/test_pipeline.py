"""The corpus pipeline, stage by stage, over made-up documents with odd rows."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, n_words string, n_removed string"


def made_up_documents():
    """(doc_id, text) whose fate is known, by what should happen to them."""

    def prose(name, n=60):
        return " ".join(f"{name}{k}" for k in range(n))

    item = prose("question", 20)
    return {
        "kept": [(1, prose("a")), (2, prose("b")), (3, prose("c") + "\n" + prose("d"))],
        "short": [(10, "too short"), (11, ""), (12, None), (None, None)],
        "copies": [(20, prose("a")), (2, prose("b")), (21, prose("b").upper())],
        "repeated": [(30, prose("e", 40) + " " + prose("c"))],  # loses the passage that 3 holds
        "emptied": [(31, prose("c", 30) + " " + prose("d", 30))],  # holds nothing but passages of 3
        "leaked": [(40, prose("f") + " " + item)],
    }, item


def write_folder(spark, folder, rows, item):
    documents = [(i, t, "en", "host", len(t or ""), "own", "column") for i, t in rows]
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage(spark, scratch):
    groups, item = made_up_documents()
    write_folder(spark, scratch, [row for rows in groups.values() for row in rows], item)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, left = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(scratch))
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), SCHEMA)
        left.append(sorted(r.doc_id for r in docs.collect()))
    rows = {r.doc_id: r for r in docs.collect()}
    assert left == [[1, 2, 2, 3, 20, 21, 30, 31, 40], [1, 2, 3, 30, 31, 40], [1, 2, 3, 30, 40], [1, 2, 3, 30]]
    assert all((r.n_words, r.n_removed, r.n_chars) == ("own", "column", len(r.text)) for r in rows.values())
    assert rows[30].text.split() == groups["repeated"][0][1].split()[:40]
    assert all(rows[i].text == text for i, text in groups["kept"])
    encoded = {r.doc_id: r for r in corpus_pipeline.run(spark, str(scratch)).collect()}
    assert set(encoded) == set(rows) and all(r.ids and r.decoded for r in encoded.values())


def test_empty_table(spark, scratch):
    write_folder(spark, scratch, [], "an item")
    assert corpus_pipeline.run(spark, str(scratch)).count() == 0
