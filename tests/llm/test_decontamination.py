import pytest
from pyspark.sql import functions as F

from slabstat.llm import decontamination as D

ITEM = ("A train leaves Paris at 9 and travels 120 km to Lyon in 2 hours while another train waits at Paris "
        "until Anna has bought 3 tickets for the way back")
OTHER = ("A train leaves Rome at 7 and travels 300 miles to Milan in 5 hours while another train waits at Rome "
         "until Peter has bought 4 tickets for the way back")
MIXED = OTHER.replace("waits at Rome", "waits at Milan")
ITEMS = [(1, ITEM), (2, "short items match too"), (3, None), (4, ""), (5, "Anna Ben Carl Dora Emil Fritz Gina Hans"),
         (6, "plain words in a row that never change at all here")]


def benchmark(spark, rows=ITEMS):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_finds_copies_and_other_parameters(spark, documents):
    docs = documents([
        (1, "Before it. " + ITEM + " And after it."), (2, "x " * 30000 + OTHER + " y" * 30000), (3, MIXED),
        (4, " ".join(ITEM.split()[:14])), (5, None), (6, ""), (7, "Nora Olaf Paul Rosa Sven Tina Udo Vera"),
        (8, ITEMS[5][1].upper()), (8, ITEMS[5][1].upper()), (8, "clean text under an id that repeats here"),
        (None, ITEM), (9, ITEM.replace("while another", "while\nyet another"))])
    docs = docs.withColumn("item_id", F.lit(0)).withColumn("slot", F.lit(0)).withColumn("hash", F.lit("h"))
    got = {(r.doc_id, r.item_id, r.reworded) for r in D.contaminated(docs, benchmark(spark)).collect()}
    assert got == {(1, 1, False), (2, 1, True), (8, 6, False), (None, 1, False), (9, 1, False)}
    kept = D.drop_contaminated(docs, benchmark(spark))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 7, 8]


def test_finds_copies_in_other_letter_case(spark, documents):
    street = "die Straße nach Gießen ist heute wegen einer großen Baustelle gesperrt"
    items = [*ITEMS, (7, street)]
    docs = documents([(1, "before " + ITEM.lower() + " after"), (2, ITEM.upper()), (3, "so " + ITEMS[4][1].lower()),
                      (4, "SO " + street.upper()), (5, ITEM.title()), (6, "anna ben carl dora and others")])
    got = {(r.doc_id, r.item_id, r.share, r.reworded) for r in D.contaminated(docs, benchmark(spark, items)).collect()}
    assert got == {(1, 1, 1.0, False), (2, 1, 1.0, False), (3, 5, 1.0, False), (4, 7, 1.0, False), (5, 1, 1.0, False)}


def test_finds_short_items_with_marks_around_them(spark, documents):
    items = [(1, "What is the capital of France?"), (2, '"Who wrote the play about Hamlet and his father?"')]
    docs = documents([(i, f"Some words before. {text} Some words after.") for i, text in items])
    got = {(r.doc_id, r.item_id, r.share) for r in D.contaminated(docs, benchmark(spark, items)).collect()}
    assert got == {(1, 1, 1.0), (2, 2, 1.0)}


def test_finds_items_under_five_words(spark, documents):
    items = [(1, "What is 2+2?"), (2, "Name three"), (3, "Photosynthesis"), (4, "?!"), (5, "Define a prime number")]
    docs = documents([(1, "First: what is 2 + 2?"), (2, "Name three"), (3, "On photosynthesis, at length"), (4, "What is 2 + 3?"),
                      (5, "to define a prime number, name three of them"), (6, "define a prime"), (7, "?!"), (8, None)])
    got = {(r.doc_id, r.item_id, r.share, r.reworded) for r in D.contaminated(docs, benchmark(spark, items)).collect()}
    assert got == {(d, i, 1.0, False) for d, i in ((1, 1), (2, 2), (3, 3), (5, 5), (5, 2))}
    kept = D.drop_contaminated(docs, benchmark(spark, items))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 6, 7, 8]


def test_finds_items_in_scripts_without_spaces(spark, documents):
    items = [(1, "一个农夫有十七只羊，除了九只以外都死了，还剩几只？"), (2, "水の沸点は何度ですか"), (3, "น้ำเดือดที่อุณหภูมิเท่าไร")]
    docs = documents([(i, f"前面的文字{text}后面的文字 and more") for i, text in items] + [(4, "一个农夫有两只狗和三只猫，它们都很好。")])
    got = {(r.doc_id, r.item_id, r.share) for r in D.contaminated(docs, benchmark(spark, items)).collect()}
    assert got == {(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0)}


def test_one_changed_occurrence_leaves_the_rest(spark, documents):
    """Paris stands twice in the item. Where Anna replaces it, she would stand
    for two names, so only the windows without it count."""
    docs = documents([(1, ITEM.replace("waits at Paris", "waits at Lille")), (2, ITEM.replace("waits at Paris", "waits at Anna"))])
    got = {(r.doc_id, r.share, r.reworded) for r in D.contaminated(docs, benchmark(spark)).collect()}
    assert got == {(1, 1.0, True), (2, 22 / 27, False)}


def test_empty_tables(spark, documents):
    docs = documents([(1, ITEM)])
    assert D.contaminated(docs.limit(0), benchmark(spark)).collect() == []
    assert D.contaminated(docs, benchmark(spark).limit(0)).collect() == []
    assert D.drop_contaminated(docs, benchmark(spark).limit(0)).count() == 1


@pytest.mark.parametrize("size", ["root", "large_root"])
def test_every_stored_copy_is_found(spark, request, size):
    """Against a plain search for each item's words in a row."""
    import duckdb
    root = request.getfixturevalue(size)
    con = duckdb.connect()
    docs = con.execute(f"SELECT doc_id, text FROM '{root}/documents.parquet'").fetchall()
    items = con.execute(f"SELECT item_id, text FROM '{root}/benchmark.parquet'").fetchall()
    flat = lambda t: " " + " ".join("".join(c if c.isalnum() else " " for c in (t or "").lower()).split()) + " "
    want = {(d, i) for d, t in docs for f in [flat(t)] for i, u in items if flat(u) in f}
    got = {(r.doc_id, r.item_id) for r in D.contamination_report(spark, root).collect()}
    assert want <= got and len(got - want) <= 0.1 * len(want), (want - got, got - want)
