"""Near-duplicate classes against brute-force fingerprints and pairwise distances."""

import random

import numpy as np
import xxhash

from ledgerline.llm.simhash import linked_stars, near_duplicates


def brute_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_classes(prints, radius):
    roots = {i: i for i in prints}

    def find(i):
        while roots[i] != i:
            i = roots[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                roots[b] = a
    return {i: find(i) for i in prints}


def test_classes_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"Wort{i}É" for i in range(300)]
    texts = {}
    for base in range(12):
        text = rng.choices(words, k=rng.choice([3, 40, 400]))
        for copy in range(6):
            changed = list(text)
            for _ in range(copy // 2):
                changed[rng.randrange(len(changed))] = rng.choice(words)
            texts[base * 6 + copy] = rng.choice([" ", "\n", "\t "]).join(changed)
    texts |= {900: None, 901: "", 902: " \n\x0b", 903: "one", 904: "ONE", 905: "a b c"}
    rows = [(i, t, "x") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    prints = {i: brute_fingerprint(t) for i, t in texts.items()}
    classes = brute_classes(prints, 4)
    assert got == {i: (f"{prints[i]:016x}", classes[i]) for i in texts}
    assert len(set(classes.values())) < len(texts)


def test_bk_tree_links_as_all_pairs_do():
    rng = random.Random(9)
    centres = [rng.getrandbits(64) for _ in range(5)]
    codes = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for c in centres for _ in range(60)}
    codes = np.array(sorted(codes), np.uint64)
    prints = {int(c): int(c) for c in codes}
    want = brute_classes(prints, 4)
    first = {}
    for a, b in linked_stars(codes.view(np.int64), 4):
        first[b & (2**64 - 1)] = a & (2**64 - 1)
    stars = {c: first.get(c, c) for c in prints}
    groups = lambda of: {frozenset(c for c in of if of[c] == r) for r in set(of.values())}
    assert groups(stars) == groups(want)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    twice = spark.createDataFrame([(3, "a b c d e"), (3, "a b c d e"), (8, "A b c d e")], schema)
    assert sorted((r.doc_id, r.component_id) for r in near_duplicates(twice).collect()) == [(3, 3), (3, 3), (8, 3)]
