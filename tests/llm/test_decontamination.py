"""Benchmark leaks: index retrieval against exhaustive scores, and planted items."""

import random

from ledgerline.llm.decontamination import Index, find_leaks, remove_leaking

DOCS = "doc_id long, text string, item_id string"


def sentence(rng, n):
    return " ".join(f"w{rng.randrange(900)}" for _ in range(n)).capitalize() + "."


def test_search_returns_every_item_above_the_threshold():
    rng = random.Random(1)
    items = []
    for i in range(300):
        weights = {b"%d" % rng.randrange(60): rng.random() for _ in range(12)}
        items.append((i, [], [], {t: w / sum(weights.values()) for t, w in weights.items()}))
    index = Index([(i, [b"x"], [], w) for i, _, _, w in items])
    for _ in range(50):
        words = {b"%d" % rng.randrange(60) for _ in range(25)}
        want = {i: sum(v for t, v in w.items() if t in words) for i, _, _, w in items}
        got = index.search(words, 0.5)
        assert got.keys() == {i for i, v in want.items() if v >= 0.5}
        assert all(abs(got[i] - want[i]) < 1e-9 for i in got)


def test_planted_items_are_found_and_clean_documents_stay(spark):
    rng = random.Random(2)
    items = [(i, f"{sentence(rng, 14)} {sentence(rng, 6)}") for i in range(30)]
    docs = {}
    for i in range(60):
        words = sentence(rng, rng.choice([5, 80, 3000])).split()
        if i % 3 == 0:
            at = rng.randrange(len(words) + 1)
            words[at:at] = items[i // 3][1].upper().split()
        docs[i] = " ".join(words)
    # the question without its answer is no leak
    docs[100] = sentence(rng, 50) + " " + items[5][1].split(". ")[0]
    docs |= {101: None, 102: "", 103: "?!"}
    frame = spark.createDataFrame([(i, t, "z") for i, t in docs.items()], DOCS)
    benchmark = spark.createDataFrame([*items, (77, None), (78, ""), items[0]], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(frame, benchmark).collect()}
    assert got == {(i, i // 3) for i in range(0, 60, 3)}
    left = remove_leaking(frame, benchmark)
    assert left.columns == frame.columns
    assert {r.doc_id for r in left.collect()} == docs.keys() - {i for i, _ in got}


def test_a_changed_word_in_a_short_last_sentence_hides_nothing(spark):
    rng = random.Random(3)
    question, answer = sentence(rng, 40), sentence(rng, 6)
    words = answer.split()
    words[3] = "changed"
    rows = [(1, f"{question} {' '.join(words)}", "z"), (2, question, "z"), (3, answer, "z")]
    frame = spark.createDataFrame(rows, DOCS)
    whole = spark.createDataFrame([(5, f"{question} {answer}")], "item_id long, text string")
    assert {r.doc_id for r in find_leaks(frame, whole).collect()} == {1, 2}
    assert {r.doc_id for r in remove_leaking(frame, whole).collect()} == {3}
    # where the answer is given, it must be found on its own
    parts = spark.createDataFrame([(5, question, answer)], "item_id long, text string, answer string")
    assert find_leaks(frame, parts, answer_col="answer").collect() == []


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "some text of a few words", "z")], DOCS)
    assert find_leaks(one, none).collect() == []
    assert remove_leaking(one, none).count() == 1
    assert find_leaks(one.limit(0), one.select(one.doc_id.alias("item_id"), "text")).collect() == []


def test_benchmark_of_several_indexes(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.decontamination.INDEX_BYTES", 500)
    rng = random.Random(4)
    items = [(i, sentence(rng, 20)) for i in range(40)]
    docs = [(i, f"{sentence(rng, 30)} {items[i][1] if i % 2 else ''}", "z") for i in range(40)] + [(50, None, None), (None, items[3][1], "z")]
    frame, benchmark = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(frame, benchmark).collect()} == {(i, i) for i in range(1, 40, 2)} | {(None, 3)}
    assert {r.doc_id for r in remove_leaking(frame, benchmark).collect()} == {*range(0, 40, 2), 50}
