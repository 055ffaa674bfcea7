"""Language identification that fuses the text with what surrounds it.

The text's likelihood under letter-trigram models is combined, by Bayes' rule,
with the declared markup language, the suffix of the address, and a prior for
the host that is smoothed towards its domain and the whole corpus.  All models
are counts over all documents, made by grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import read_table, stored

UNDETERMINED = "und"
BUCKETS = 1 << 16
# Neighbouring trigrams are not independent: text evidence counts as this many at most.
EVIDENCE = 40.0
# Pseudo-documents with which a host follows its domain, and a domain the corpus.
SMOOTHING = 20.0
# What every trigram counts in every language besides its occurrences.
PSEUDO = 0.1

# ASCII letters in lower case and bytes of other scripts; everything else is a blank.
_FOLD = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256)).lower()


def trigrams(text: bytes | None) -> np.ndarray:
    """Bucket numbers of the byte trigrams of a text's words."""
    words = (text or b"").translate(_FOLD).split()
    if not words:
        return np.zeros(0, np.uint32)
    raw = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    mixed = raw[:-2] * np.uint32(0x9E3779B1) + raw[1:-1] * np.uint32(0x85EBCA6B) + raw[2:] * np.uint32(0xC2B2AE35)
    return mixed >> np.uint32(16)


def identify(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    declared_col: str | None = "lang",
    host_col: str | None = "source",
    url_col: str | None = None,
    candidates: int = 64,
) -> DataFrame:
    """One row per document: ``language``, its ``probability``, and ``text_language``.

    Known languages are all declared codes, however rare.  A text without
    letters, NULL and empty ones included, and a text that no known language
    explains better than chance, is ``und``.  Where a language has too little
    other text to judge by, a text that declares it is not called chance.
    Missing declarations, hosts and addresses count as values of their own.
    ``row_key`` tells rows with equal ids apart.

    Every text is measured under every language.  Where there are more than
    ``candidates`` languages, its context then decides among that many best by
    text, that many with the most text in the corpus, and the declared one.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")) if name else F.lit("")
    site = F.regexp_extract(F.lower(text(url_col)), "^[a-z]+://([^/?#:]*)", 1)
    host = text(host_col) if host_col else site
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        row_key(id_col, text_col).alias("row_key"),
        F.regexp_extract(F.lower(text(declared_col)), "^[a-z]+", 0).alias("declared"),
        host.alias("host"),
        F.regexp_extract(host, r"([^.]*\.[^.]*)$", 1).alias("domain"),
        F.regexp_extract(site, r"\.([a-z]+)$", 1).alias("suffix"),
        F.col(text_col).cast("string").alias("text"),
    )
    model = train(rows)
    scored = stored(text_evidence(rows, model, candidates), "language_evidence")
    n = len(model.languages)
    heard = {r.guess: r.heard for r in _heard(scored).collect()}
    total = [heard.get(i, 0) for i in range(n)]
    overall = _constants([(t + 1) / (sum(total) + n) for t in total])
    totals = _constants([float(t) for t in total])
    domains = _counts(scored, "domain").select("domain", F.col("found").alias("near"), F.col("size").alias("near_size"))
    hosts = stored(_counts(scored, "host", "domain").join(domains, "domain"), "host_languages")
    fused = scored.join(hosts, ["host", "domain"])

    def context(lang: Column) -> Column:
        """Log-probability of the language at this host."""
        parent = _smoothed("near", lang, F.get(overall, lang), F.col("near_size"))
        return F.log(_smoothed("found", lang, parent, F.col("size")))

    terms = [context]
    for name in ("declared", "suffix"):
        shown = _counts(scored, name).select(
            name, F.col("found").alias(f"{name}_found"), ((F.col("size") + 1) / (sum(total) + 1)).alias(f"{name}_share")
        )
        fused = fused.join(stored(shown, f"{name}_languages"), name)
        # log-probability that a document in the language shows this value
        terms.append(
            lambda lang, name=name: F.log(
                _smoothed(f"{name}_found", lang, F.col(f"{name}_share"), F.get(totals, lang))
            )
        )
    # context chooses among languages; it does not make chance of a text that one explains
    open_to = lambda lang: (lang < n - 1) | (F.col("guess") == n - 1)
    score = F.zip_with("langs", "evidence", lambda lang, e: F.when(open_to(lang), sum((t(lang) for t in terms), e)).otherwise(-1e9))
    names = F.split(F.lit(",".join(model.languages)), ",")
    # the best text evidence is 0, so the sum does not vanish
    everything = F.aggregate("score", F.lit(0.0), lambda a, x: a + F.exp(x))
    top = F.get("langs", F.array_position("score", F.array_max("score")).cast("int") - 1)
    return fused.withColumn("score", score).select(
        "doc_id",
        F.when(F.col("letters"), F.get(names, top)).otherwise(UNDETERMINED).alias("language"),
        F.when(F.col("letters"), F.exp(F.array_max("score")) / everything).otherwise(1.0).alias("probability"),
        F.when(F.col("letters"), F.get(names, F.col("guess"))).otherwise(UNDETERMINED).alias("text_language"),
        "declared",
        "row_key",
    )


def row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col).cast("long"), F.col(text_col).cast("string"))


@dataclass
class TrigramModel:
    """Trigram counts of every language, holding only the trigrams that it has.

    Entries ``starts[b]`` to ``starts[b + 1]`` belong to trigram b: the languages
    that have it, and by how much its log-probability there exceeds that of an
    unseen trigram, ``unseen``.  ``und``, the last language, has all trigrams
    equally often.
    """

    languages: list[str]
    starts: np.ndarray
    langs: np.ndarray
    gains: np.ndarray
    sizes: np.ndarray
    unseen: np.ndarray


def train(rows: DataFrame) -> TrigramModel:
    """The model of all declared languages; every document counts for the one it declares."""
    declared = rows.select("declared").distinct().filter(~F.col("declared").isin("", UNDETERMINED))
    languages = sorted(r.declared for r in declared.collect())
    numbers = {x: i for i, x in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            places: dict[int, list[int]] = {}
            for i, name in enumerate(batch.column(0).to_pylist()):
                if name in numbers:
                    places.setdefault(numbers[name], []).append(i)
            for lang, found in places.items():
                counts = np.zeros(BUCKETS, np.int64)
                for i in found:
                    np.add.at(counts, trigrams(texts[i].as_py()), 1)
                bucket = np.flatnonzero(counts).astype(np.int32)
                columns = [pa.array(np.full(len(bucket), lang, np.int32)), pa.array(bucket), pa.array(counts[bucket])]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "n"])

    counted = rows.select("declared", "text").mapInArrow(count, "lang int, bucket int, n long")
    # at most one row per language and trigram that occurs in it
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    lang, bucket, n = (c.to_numpy() for c in table.columns)
    sizes = np.bincount(lang, n, len(languages) + 1) + PSEUDO * BUCKETS
    order = np.lexsort((lang, bucket))
    return TrigramModel(
        [*languages, UNDETERMINED],
        np.searchsorted(bucket[order], np.arange(BUCKETS + 1)),
        lang[order],
        np.log1p(n[order] / PSEUDO).astype(np.float32),
        sizes,
        np.log(PSEUDO / sizes),
    )


def text_evidence(rows: DataFrame, model: TrigramModel, candidates: int) -> DataFrame:
    """``rows`` with the text replaced by its log-likelihood under its candidate languages.

    Adds ``langs`` and, for each, ``evidence``, relative to the best language,
    ``guess``.  A text is no evidence for itself: its own trigrams are taken out
    of the language it declares, so a wrong code on a few documents makes no
    language.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)
    numbers = {x: i for i, x in enumerate(model.languages[:-1])}
    smoothing = PSEUDO * BUCKETS

    def likelihoods(text: bytes | None, own: int | None, model: TrigramModel) -> tuple[np.ndarray, bool]:
        found = trigrams(text)
        if not len(found):
            return np.zeros(len(model.languages)), False
        seen, times = np.unique(found, return_counts=True)
        first, many = model.starts[seen], model.starts[seen + 1] - model.starts[seen]
        entries = np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
        langs, gains = model.langs[entries], model.gains[entries]
        total = len(found) * model.unseen + np.bincount(langs, gains * np.repeat(times, many), len(model.languages))
        if own is not None:
            others = model.sizes[own] - len(found)
            left = PSEUDO * np.exp(gains[langs == own].astype(np.float64)) - times
            total[own] = times @ np.log(np.maximum(left, PSEUDO) / others)
            if others < 2 * smoothing:
                total[own] = max(total[own], total[-1])
        return (total - total.max()) / len(found) * min(EVIDENCE, len(found)), True

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        everything = np.arange(len(model.languages), dtype=np.int32)
        few = len(everything) <= candidates
        common = np.argsort(-model.sizes[:-1], kind="stable")[:candidates]
        for batch in batches:
            langs, evidence, guesses, letters = [], [], [], []
            declared = batch.column(batch.schema.get_field_index("declared")).to_pylist()
            for name, text in zip(declared, batch.column(batch.num_columns - 1).cast(pa.binary())):
                own = numbers.get(name)
                total, has_letters = likelihoods(text.as_py(), own, model)
                chosen = everything
                if not few:
                    likely = np.argpartition(total, -candidates)[-candidates:]
                    named = [total.argmax(), len(total) - 1, *([] if own is None else [own])]
                    chosen = np.unique(np.concatenate([likely, common, named])).astype(np.int32)
                langs.append(chosen)
                evidence.append(total[chosen])
                guesses.append(int(total.argmax()))
                letters.append(has_letters)
            columns = [
                *batch.columns[:-1],
                pa.array(langs, pa.list_(pa.int32())),
                pa.array(evidence, pa.list_(pa.float64())),
                pa.array(guesses, pa.int32()),
                pa.array(letters, pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "langs", "evidence", "guess", "letters"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(score, f"{kept}, langs array<int>, evidence array<double>, guess int, letters boolean")


def _heard(scored: DataFrame, *by: str) -> DataFrame:
    """Documents with letters per group and language that their text speaks for."""
    return scored.groupBy(*by, "guess").agg(F.sum(F.col("letters").cast("long")).alias("heard"))


def _counts(scored: DataFrame, *by: str) -> DataFrame:
    """The same as one map ``found`` per group, and their sum ``size``."""
    found = F.map_from_entries(F.collect_list(F.struct("guess", "heard")))
    return _heard(scored, *by).groupBy(*by).agg(found.alias("found"), F.sum("heard").alias("size"))


def _smoothed(found: str, lang: Column, expected: Column, size: Column) -> Column:
    """Share of ``lang`` in a group of ``size``, drawn towards the ``expected`` share."""
    count = F.coalesce(F.try_element_at(F.col(found), lang), F.lit(0))
    return (count + SMOOTHING * expected) / (size + SMOOTHING)


def _constants(values: list[float]) -> Column:
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def keep_identified(docs: DataFrame, **columns: str | None) -> DataFrame:
    """``docs``, all columns, without the documents whose language is undetermined."""
    rejected = stored(
        identify(docs, **columns).filter(F.col("language") == UNDETERMINED).select(F.col("row_key").alias("_key")),
        "without_language",
    )
    key = row_key(columns.get("id_col", "doc_id"), columns.get("text_col", "text"))
    return docs.join(rejected, key == rejected["_key"], "left_anti")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    return identify(read_table(spark, folder, "documents")).drop("row_key")
