"""Line removal against a brute-force comparison of all lines."""

import random

from ledgerline.llm.line_dedup import remove_repeated_lines


def distance_at_most_one(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def brute(docs, min_chars):
    seen, out = [], {}
    for i, text in sorted(docs.items()):
        if text is None:
            out[i] = None
            continue
        kept = []
        for raw in text.split("\n"):
            line = raw.strip(" ")
            near = len(line) >= min_chars and any(len(s) >= min_chars and distance_at_most_one(line, s) for s in seen)
            if not line or not (line in seen or near):
                kept.append(raw)
            seen.append(line)
        out[i] = "\n".join(kept)
    return out


def edited(rng, line):
    i = rng.randrange(len(line) + 1)
    return rng.choice([line[:i] + "ß" + line[i:], line[:i] + line[i + 1 :], line[:i] + "x" + line[i + 1 :], line, line + " "])


def test_matches_brute_force(spark):
    rng = random.Random(3)
    lines = ["".join(rng.choices("ab é", k=rng.randrange(1, 70))) for _ in range(40)]
    docs = {}
    for i in range(60):
        picked = [rng.choice(lines) for _ in range(rng.randrange(1, 9))]
        for _ in range(rng.randrange(3)):
            picked = [edited(rng, line) if rng.random() < 0.5 else line for line in picked]
        docs[i] = "\n".join(picked)
    docs |= {60: None, 61: "", 62: "\n\n", 63: "x" * 3000, 64: "x" * 2999 + "y"}
    rows = [(i, t, "keep", 7) for i, t in docs.items()]
    frame = spark.createDataFrame(rows, "doc_id long, text string, line string, at int")
    result = remove_repeated_lines(frame)
    assert result.columns == frame.columns
    got = {r.doc_id: r.text for r in result.collect()}
    want = brute(docs, 20)
    assert got == want
    assert got != docs


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert remove_repeated_lines(spark.createDataFrame([], schema)).collect() == []
    line = "one line of more than twenty characters"
    rows = [(None, line), (4, line), (4, line), (9, f"short\n{line}!")]
    got = [tuple(r) for r in remove_repeated_lines(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(got, key=str) == sorted([(None, line), (4, ""), (4, ""), (9, "short")], key=str)


def test_short_lines_repeat_only_equal_ones(spark):
    rows = [(1, "Read more\n\nPage 1\n\t\nx"), (2, " Read more\n\nPage 2\n\t\nx\nx"), (3, "Page 2\nnew")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "\nPage 2\n\t", 3: "new"}


def test_long_lines_of_every_length_around_the_stretches(spark):
    rng = random.Random(5)
    docs = {}
    for n in [*range(60, 70), *range(124, 133), *range(188, 196), 256, 257, 640, 1000]:
        line = "".join(rng.choices("abcdé €", k=n - 2)) + "zz"
        for place in (0, n // 2, n - 1, rng.randrange(n)):
            line = line[::-1]
            base = f"<{line}>"
            docs[len(docs)] = base
            docs[len(docs)] = rng.choice([base[: place + 1] + "x" + base[place + 1 :], base[: place + 1] + base[place + 2 :], base[:place] + "#" + base[place + 1 :]])
            docs[len(docs)] = base[: n // 3] + "##" + base[n // 3 :]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()}
    assert got == brute(docs, 20)


def test_lines_of_a_million_characters(spark):
    rng = random.Random(6)
    line = "".join(rng.choices("abcdefgh ", k=1_000_000)) + "."
    rows = [(1, line), (2, line[:700_000] + "X" + line[700_000:]), (3, line[:9] + line[12:])]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: line, 2: "", 3: rows[2][1]}
