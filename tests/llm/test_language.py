"""Language identification on made-up languages with distinct letters."""

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.language import BUCKETS, EVIDENCE, PSEUDO, identify, keep_identified, text_evidence, train, trigrams

SCHEMA = "doc_id long, text string, lang string, source string, url string, language string"
LETTERS = {"aa": "abcde", "bb": "fghij", "cc": "klmno"}


def text(rng, code, n=60):
    return " ".join("".join(rng.choices(LETTERS[code], k=rng.randrange(2, 8))) for _ in range(n))


def corpus(rng, n=240):
    rows = []
    for i in range(n):
        code = rng.choice("aaa bbb ccc".split())[:2]
        declared = code if rng.random() < 0.9 else rng.choice([None, "", "aa", "xx-1"])
        rows.append((i, text(rng, code), declared, f"host{code}", f"http://www.host{code}.org.{code}/1", code))
    return rows


def test_text_decides_and_context_settles_short_texts(spark):
    rng = random.Random(7)
    rows = corpus(rng)
    # one shared letter says nothing; the declared language and the host do
    rows += [(1000, "z", "bb", "hostbb", None, "bb"), (1001, "Z!", "cc", "hostcc", None, "cc")]
    got = {r.doc_id: r for r in identify(spark.createDataFrame(rows, SCHEMA)).collect()}
    right = sum(got[i].language == code for i, *_, code in rows[:-2])
    assert len(got) == len(rows) and right == len(rows) - 2
    assert got[1000].language == "bb" and got[1001].language == "cc"
    by_url = identify(spark.createDataFrame(rows, SCHEMA), declared_col="lang", host_col=None, url_col="url")
    assert sum(r.language == rows[r.doc_id][5] for r in by_url.collect() if r.doc_id < 1000) == len(rows) - 2


def test_texts_without_a_known_language_go(spark):
    rng = random.Random(8)
    rows = corpus(rng)
    odd = [(900, None, None, None, None, None), (901, "", "aa", "hostaa", None, None), (902, "12 %%", "aa", None, None, None)]
    foreign = [(903, "".join(rng.choices("пруwvyxжщ ", k=3000)), None, "other", None, None)]
    frame = spark.createDataFrame(rows + odd + foreign, SCHEMA)
    left = keep_identified(frame)
    assert left.columns == frame.columns
    assert {r.doc_id for r in left.collect()} == {r[0] for r in rows}


def test_rare_languages_are_named_and_kept(spark):
    rng = random.Random(10)
    rows = corpus(rng, 900)
    made = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(60))
    rare = [(2000 + i, made("αβγδε"), "el", "hostaa", None, "el") for i in range(3)]
    # one text alone in its language, one that only an undeclared text shares, and a wrong code
    rare += [(2010, made("pqrst"), "dd", "hostbb", None, "dd"), (2011, made("αβγδε"), None, "hostcc", None, "el")]
    rare += [(2012, text(rng, "aa"), "zz", "hostaa", None, "aa")]
    frame = spark.createDataFrame(rows + rare, SCHEMA)
    got = {r.doc_id: r.language for r in identify(frame).collect()}
    assert {r[0]: got[r[0]] for r in rare} == {r[0]: r[5] for r in rare}
    assert keep_identified(frame).count() == len(rows + rare)


def test_empty_table_and_repeated_rows(spark):
    assert identify(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = corpus(random.Random(9))
    assert identify(spark.createDataFrame(rows + rows, SCHEMA)).count() == 2 * len(rows)


def brute_evidence(rows):
    """Log-likelihoods from full counts of all other texts of each declared language."""
    known = sorted({r[2] for r in rows if r[2]})
    out = {}
    for i, text, name in rows:
        found = trigrams(text.encode())
        total = []
        for lang in known:
            counts = np.full(BUCKETS, PSEUDO)
            for j, other, declared in rows:
                if declared == lang and i != j:
                    np.add.at(counts, trigrams(other.encode()), 1)
            total.append(np.log(counts / counts.sum())[found].sum())
        total.append(-len(found) * np.log(BUCKETS))
        scaled = np.array(total) * min(EVIDENCE, len(found)) / len(found)
        if name:
            # these languages are small: a text that declares one is not called chance
            scaled[known.index(name)] = max(scaled[known.index(name)], scaled[-1])
        out[i] = scaled - scaled.max()
    return out


def test_evidence_equals_full_counts(spark):
    rng = random.Random(31)
    rows = [(i, text(rng, code := rng.choice(["aa", "bb", "cc"]), rng.randrange(1, 30)), rng.choice([code, code, "", "aa"])) for i in range(40)]
    frame = spark.createDataFrame([(i, name, t) for i, t, name in rows], "doc_id long, declared string, text string")
    got = {r.doc_id: r for r in text_evidence(frame, train(frame), 64).collect()}
    for i, want in brute_evidence(rows).items():
        assert np.allclose(got[i].evidence, want, atol=1e-3) and got[i].guess == want.argmax()


def test_thousands_of_junk_codes_change_nothing(spark):
    rng = random.Random(32)
    rows = corpus(rng, 900)
    code = lambda i: "q" + "".join(chr(97 + int(d)) for d in str(i))
    junk = [(5000 + i, text(rng, c := rng.choice(["aa", "bb", "cc"])), code(i), f"host{c}", None, c) for i in range(3000)]
    frame = spark.createDataFrame(rows + junk, SCHEMA)
    got = identify(frame).join(frame.select("doc_id", F.col("language").alias("want")), "doc_id")
    assert got.count() == len(rows + junk)
    assert got.filter("language != want").count() == 0
    evidence = text_evidence(frame.select("doc_id", F.col("lang").alias("declared"), "text"), train(frame.select(F.col("lang").alias("declared"), "text")), 64)
    assert evidence.agg(F.max(F.size("langs"))).first()[0] <= 131
