"""Optimal length boundaries, and batches that hold every token."""

import itertools
import random
import re
from collections import defaultdict

from ledgerline.llm.packing import bucket_boundaries, pack
from ledgerline.llm import tokens
from ledgerline.llm.tokens import count_tokens, default_vocabulary, encoding


def padding(histogram, bounds):
    return sum(n * (min(b for b in bounds if b >= length) - length) for length, n in histogram.items())


def test_boundaries_are_optimal():
    rng = random.Random(6)
    for _ in range(30):
        histogram = {rng.randrange(1, 60): rng.randrange(1, 50) for _ in range(8)}
        for buckets in (1, 3, 20):
            got = bucket_boundaries(histogram, buckets)
            assert len(got) <= buckets
            best = min(
                padding(histogram, (*inner, max(histogram)))
                for k in range(min(buckets, len(histogram)))
                for inner in itertools.combinations(sorted(histogram)[:-1], k)
            )
            assert padding(histogram, got) == best


def test_every_token_is_in_one_batch_within_budget(spark):
    rng = random.Random(8)
    docs = {i: " ".join(rng.choices(["the", "of", "Haus", "élan"], k=rng.randrange(1, 300))) for i in range(200)}
    docs |= {900: None, 901: "", 902: "word " * 5000}
    frame = spark.createDataFrame([(i, t, "s") for i, t in docs.items()], "doc_id long, text string, slice string")
    rows = pack(frame, max_tokens=128, batch_tokens=1024, buckets=5).collect()
    encode, pieces, batches = encoding(default_vocabulary()).encode_ordinary, defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.first_token, r.n_tokens))
        batches[r.batch_id].append(r)
    for i, text in docs.items():
        end = 0
        for first, n in sorted(pieces[i]):
            assert first == end and 0 < n <= 128
            end += n
        assert end == len(encode(text or "")) + 1
    for batch in batches.values():
        assert len({r.padded_tokens for r in batch}) == 1 and len(batch) * batch[0].padded_tokens <= 1024
        assert sorted(r.batch_row for r in batch) == list(range(len(batch)))
    assert len({r.padded_tokens for r in rows}) == 5
    # no more than one batch of a bucket is left unfilled
    for length in {r.padded_tokens for r in rows}:
        sizes = [len(b) for b in batches.values() if b[0].padded_tokens == length]
        assert sum(n < 1024 // length for n in sizes) <= 1


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_cutting_long_blanks_leaves_the_tokens(monkeypatch):
    tokenizer = encoding(default_vocabulary())
    monkeypatch.setattr(tokens, "_LONG_BLANKS", re.compile(tokens._LONG_BLANKS.pattern.replace("10000", "3")))
    rng = random.Random(7)
    for _ in range(500):
        text = "".join(rng.choice([" ", "  ", "    ", "\n", "\t", "\u3000", "\x1c", "word", "é", "9", "'s", "!"]) for _ in range(rng.randrange(30)))
        assert count_tokens(tokenizer, text) == len(tokenizer.encode_ordinary(text))


def test_a_million_blanks(spark):
    texts = [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b"]
    rows = pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), max_tokens=1 << 22).collect()
    assert {r.doc_id for r in rows} == {0, 1} and len(rows) == 2
