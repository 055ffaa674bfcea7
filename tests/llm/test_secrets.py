"""Secret spans against Python's regular expressions; all keys are made up for the test."""

import base64
import hashlib
import random
import re
import uuid

from ledgerline.llm.secrets import secret_report

ASSIGN = re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def base_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in sorted(found)]


def test_base_spans_and_random_strings(spark, tmp_path):
    rng = random.Random(13)
    noise = lambda letters, n: "".join(rng.choices(letters, k=n))
    base62 = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    docs, keys = {}, {}
    for i in range(150):
        parts = [
            "Élan 😀", "password", 'PassWd : "' + noise(base62, 14), "token = secret: " + noise(base62, 20),
            "api_key=" + noise(base62, 11), "AKIA" + noise("ABC123", rng.randrange(10, 18)),
            noise("0123456789abcdef", rng.randrange(8, 50)), "\x01", "ab" * 12, "Section-2-of-the-General-Terms-and-Conditions-of-the-Sale-and-the-Delivery", "\n",
        ]
        docs[i] = " ".join(rng.choices(parts, k=rng.randrange(12)))
        if i % 3 == 0:
            keys[i] = base64.b64encode(rng.randbytes(30)).decode()
            docs[i] += " " + keys[i]
    docs |= {900: None, 901: ""}
    rows = [(i, t, "x") for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, hex string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in secret_report(spark, str(tmp_path)).collect()}
    assert got.keys() == docs.keys()
    hit = 0
    for i, text in docs.items():
        want = base_spans(text or "")
        assert got[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [sum(s.startswith(k) for s in want) for k in ("assign", "access", "hex")]
        spans = got[i].spans.split(",") if got[i].spans else []
        assert [s for s in spans if not s.startswith("random")] == want
        found = [text[int(s.split(":")[1]) : int(s.split(":")[2])] for s in spans if s.startswith("random")]
        assert not any("General" in f for f in found)
        hit += i in keys and keys[i].rstrip("=") in found
    assert hit >= 0.9 * len(keys)


def test_random_keys_in_one_case(spark, tmp_path):
    rng = random.Random(14)
    lower, upper = "abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    keys = {}
    for i in range(90):
        keys[i] = "".join(rng.choices((lower, upper)[i % 2], k=40)) if i % 3 else str(uuid.UUID(int=rng.getrandbits(128)))
    # ordinary strings of the same letters, and a ruled line
    plain = ["the-annual-report-of-the-committee-on-the-state-of-the-streets-in-2023-and-the-rest-of-the-street-trees", "-" * 40 + "1"]
    rows = [(i, f"see {key} there") for i, key in keys.items()] + [(100 + i, plain[i % 2]) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.spans for r in secret_report(spark, str(tmp_path)).collect()}
    for kind in range(3):
        found = [got[i] == f"random:4:{4 + len(key)}" for i, key in keys.items() if i % 3 == kind]
        assert sum(found) >= 0.9 * len(found)
    assert not any(got[i] for i in range(100, 140))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert secret_report(spark, str(tmp_path)).collect() == []


def test_very_long_texts(spark, tmp_path):
    rng = random.Random(15)
    sums = [f"{rng.getrandbits(128):032x}" for _ in range(20_000)]
    docs = {1: "\n".join(f"{h}  file{i}" for i, h in enumerate(sums)), 2: "ACGT" * 50_000, 3: "-" * 200_000 + "1", 4: "token=abcdefghijkl\n" * 20_000}
    spark.createDataFrame(list(docs.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in secret_report(spark, str(tmp_path)).collect()}
    assert [got[i].n_hex for i in docs] == [20_000, 0, 0, 0]
    assert got[4].n_assign == 20_000
    for i, text in docs.items():
        assert got[i].base_sha256 == hashlib.sha256(",".join(base_spans(text)).encode()).hexdigest()
    assert got[2].spans == got[3].spans == ""
