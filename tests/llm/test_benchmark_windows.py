"""Edited benchmark items at the edges of documents, on words made up for these tests."""

from keyfold.llm.decontamination import contaminated_passages

ITEM = [f"q{i}" for i in range(40)]


def test_documents_about_as_long_as_the_item(spark):
    texts = [ITEM[:-1], ITEM[1:], ["x", *ITEM[1:-1], "y"], ["z", "x", *ITEM[1:-1], "y"], ITEM[:30], ["other"] * 50]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(7, " ".join(ITEM))], "item_id long, text string")
    found = {r.doc_id: round(r.similarity, 3) for r in contaminated_passages(docs, items).collect()}
    assert found == {0: round(35 / 36, 3), 1: round(35 / 36, 3), 2: round(34 / 38, 3), 3: round(34 / 38, 3)}


def test_one_changed_word_in_fifty(spark):
    texts = [[f"i{i}w{k}" for k in range(50)] for i in range(300)]
    items = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "item_id long, text string")
    edited = [(i, " ".join([*t[:25], "changed", *t[26:]])) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(edited, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated_passages(docs, items).collect()}
    assert found == {(i, i) for i in range(300)}
