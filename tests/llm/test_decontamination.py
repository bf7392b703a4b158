from carelake.llm import decontamination

ITEMS = [
    (1, "Tom buys 12 apples for 3 dollars each at the market. How many dollars does Tom pay for all apples in the end?"),
    (2, "A train leaves the old station at noon and travels north for 90 km before it stops near the river to rest."),
    (3, "too short"), (4, None), (2, "A train leaves the old station at noon and travels north for 90 km before it stops near the river to rest."),
]
FILLER = " ".join(f"filler{i}" for i in range(300))


def _leaks(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as item_id")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    return {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs, items).collect()}, docs, items


def test_exact_and_changed_questions(spark):
    tom, train = ITEMS[0][1], ITEMS[1][1]
    changed = tom.replace("Tom", "Anna").replace("12", "40").replace("3 dollars", "7 euros")
    mixed = tom.replace("Tom buys", "Anna buys").replace("does Tom pay", "does Zoe pay")
    texts = [f"{FILLER} {tom} {FILLER}", f"{FILLER}\n{changed}", train.upper(), FILLER, None, "", tom[:40],
             f"{tom} {FILLER} {train}", "At noon the train stops near the river.", " ".join([train] * 50)]
    found, docs, items = _leaks(spark, texts)
    assert set(found) == {(0, 1), (1, 1), (2, 2), (7, 1), (7, 2), (9, 2)}
    assert found[0, 1].changed_slots == 0 and found[1, 1].changed_slots >= 3
    clean = decontamination.drop_leaks(docs, items)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6, 8]
    inconsistent, _, _ = _leaks(spark, [mixed.replace("apples", "apples")])
    assert all(r.covered < 1 for r in inconsistent.values())


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, ITEMS[0][1])], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0
    assert decontamination.drop_leaks(docs, items.limit(0)).count() == 1


def test_rows_are_judged_whatever_their_id(spark):
    rows = [(None, ITEMS[0][1]), (None, FILLER), (1, ITEMS[0][1]), (1, ITEMS[0][1]), (1, FILLER)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    kept = decontamination.drop_leaks(docs, items).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, FILLER), (None, FILLER)]


def test_names_that_open_sentences(spark):
    item = ("Tom has 5 apples and 3 pears. Tom gives 2 apples to a friend. Tom buys 4 more. "
            "How many fruits does Tom have?")
    once = "Maria walks along the river to the old mill and then back home before it gets dark."
    texts = [item.replace("Tom", "Anna"), f"{FILLER} {item.replace('Tom', 'Anna')}", item, item.upper(),
             once.replace("Maria", "Peter"), f"{FILLER}\n{once}", FILLER]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, once)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed_slots for r in decontamination.find_leaks(docs, items).collect()}
    assert set(found) == {(0, 1), (1, 1), (2, 1), (3, 1), (4, 2), (5, 2)}
    assert found[0, 1] == found[1, 1] == found[4, 2] == 1 and found[2, 1] == found[5, 2] == 0


def test_short_items_word_for_word(spark):
    short = ["Name three primes", "What is 17 plus 25 minus 8?", "Which river flows through Paris?",
             "Add 1 2 3 4 5 6 7 8 9 10 11 12"]
    texts = [f"{FILLER}\n{s} {FILLER}" for s in short] + [FILLER, "Name three large primes", "What is 17 plus 25?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(short)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.covered for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(i, i): 1.0 for i in range(len(short))}
