"""Quality scores on prose and noise, judged on documents kept from training."""

import random
import zlib

from ledgerline.llm.quality_model import score_quality

DOCS = "doc_id long, text string, score string, lang string"
LABELS = "doc_id long, quality int"


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(21)
    docs, labels = [], []
    for i in range(700):
        words = ["".join(rng.choices("aeiounrst", k=rng.randrange(2, 9))) for _ in range(rng.randrange(5, 60))]
        good = rng.random() < 0.7
        noise = rng.choice([lambda w: w.upper() + "!!", lambda w: w + "%%%", lambda w: words[0]])
        docs.append((i, " ".join(words if good else map(noise, words)), "", "en"))
        labels.append((i, int(good)))
    docs += [(9000, None, "", None), (9001, "", "", None), (9002, "ab " * 600_000, "", None)]
    got = {r.doc_id: r for r in score_quality(spark.createDataFrame(docs, DOCS), spark.createDataFrame([*labels, (3, None)], LABELS)).collect()}
    assert len(got) == len(docs)
    out = [i for i in range(700) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert {i for i in got if got[i].held_out and i < 700} == set(out)
    assert sum(got[i].predicted == labels[i][1] for i in out) >= 0.95 * len(out)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())
    assert got[9000].score == got[9001].score


def test_without_labels_and_documents(spark):
    docs, labels = spark.createDataFrame([(1, "some text", "", "")], DOCS), spark.createDataFrame([], LABELS)
    assert [r.score for r in score_quality(docs, labels).collect()] == [0.5]
    assert score_quality(docs.limit(0), labels).collect() == []
