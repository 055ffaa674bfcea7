"""Removal of passages that occurred before."""

import random

from ledgerline.llm.span_dedup import remove_repeated_spans

SCHEMA = "doc_id long, text string, id int, span string"


def prose(rng, n):
    words, out = 0, []
    while words < n:
        size = rng.choice([1, 3, 8, 30])
        out.append(" ".join(f"w{rng.randrange(5000)}é" for _ in range(size)).capitalize() + rng.choice([".", "!", ",", ""]))
        words += size
    return " ".join(out) + "."


def test_planted_passages_go_and_the_rest_stays(spark):
    rng = random.Random(11)
    passages = [prose(rng, 60) for _ in range(6)]
    docs, before, after = {}, {}, {}
    for i in range(60):
        before[i], after[i] = prose(rng, rng.randrange(1, 200)), prose(rng, rng.randrange(1, 200))
        middle = f" {passages[i % 6]} " if i % 2 else " "
        docs[i] = before[i] + middle + after[i]
    docs |= {70: None, 71: "", 72: "\n\n.", 73: "One. Two. Three."}
    docs[74] = docs[73] + " " + prose(rng, 30)
    frame = spark.createDataFrame([(i, t, 1, "s") for i, t in docs.items()], SCHEMA)
    result = remove_repeated_spans(frame)
    assert result.columns == [*frame.columns, "removed_sentences"]
    got = {r.doc_id: r for r in result.collect()}
    assert got.keys() == docs.keys()
    for i, text in docs.items():
        if i % 2 and 6 <= i < 60:
            left = set(passages[i % 6].split()) & set(got[i].text.split())
            assert len(left) < 0.7 * len(passages[i % 6].split()) and got[i].removed_sentences
            assert before[i].split()[0] in got[i].text and after[i].split()[-1] in got[i].text
        else:
            assert got[i].text == text and got[i].removed_sentences == 0


def test_repeats_in_one_document_and_shared_ids(spark):
    rng = random.Random(12)
    text = " ".join(" ".join(f"w{rng.randrange(5000)}" for _ in range(9)) + "." for _ in range(6))
    rows = [(1, text + "\n" + text, 0, ""), (None, "Other words stand here.", 0, ""), (5, text, 0, ""), (5, text, 0, "")]
    got = sorted(remove_repeated_spans(spark.createDataFrame(rows, SCHEMA)).collect(), key=str)
    assert sorted(r.text for r in got if r.doc_id == 5) == ["", ""]
    assert [r.text for r in got if r.doc_id == 1] == [text]
    assert remove_repeated_spans(spark.createDataFrame([], SCHEMA)).collect() == []


def test_passages_of_51_words_that_begin_and_end_inside_sentences(spark):
    rng = random.Random(15)
    words = lambda n: " ".join(f"w{rng.randrange(50000)}" for _ in range(n))
    rows = []
    for i in range(200):
        source = " ".join(words(rng.randrange(8, 30)) + "." for _ in range(8)).split()
        at = rng.randrange(len(source) - 51)
        rows.append((i, " ".join(source), 0, ""))
        rows.append((1000 + i, f"{words(9)} {' '.join(source[at : at + 51])} {words(9)}.", 0, ""))
    got = remove_repeated_spans(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id for r in got if r.removed_sentences} == {1000 + i for i in range(200)}
