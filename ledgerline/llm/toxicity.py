"""Toxicity from a bidirectional gated recurrent network over windows of words.

Every word enters as the sum of two learned vectors: one for the word and the
mean of those of its character sequences.  The network reads windows of words
in both directions, attention picks the telling places, and a text counts as
toxic as its worst window.  Only whole texts have labels, so training too takes
each text's worst window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import read_table

BITS, SIZE, HIDDEN = 16, 8, 8
# Words per window; every window shares half its words with the next.
WINDOW, STEP = 32, 16
# Texts are read in blocks of about this many bytes, which bounds memory.
BLOCK = 1 << 18
# Bytes of letters and digits; all bytes of characters beyond ASCII count as letters.
_LETTER = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
# Sightings at the average share of toxic texts that every word starts with, so that a few real ones say little.
DOUBT = 30
# Share of the learning rate for the vectors of words, which would learn single texts by heart.
SLOW = 0.1
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Reading:
    """Words of some texts as the network takes them."""

    words: np.ndarray  # bucket of every distinct word
    grams: np.ndarray  # buckets of two character sequences for every letter of these words
    first: np.ndarray  # place in `grams` where each word begins
    windows: np.ndarray  # distinct words of every window; len(words) where a text has ended
    texts: np.ndarray  # first window of every text


def read_texts(texts: list[bytes]) -> Reading:
    """Cut lower-case texts into words, and these into overlapping windows; a text without words has one empty window."""
    raw = np.frombuffer(b" " + b" ".join(texts) + b"      ", np.uint8)
    letter = _LETTER[raw]
    wide = np.where(letter, raw, 32).astype(np.uint64)
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    shift = np.uint64(64 - BITS)
    # a word is known by the sum of its mixed letter triples
    triples = np.zeros(len(raw), np.uint64)
    triples[1:-1] = (wide[:-2] * np.uint64(65536) + wide[1:-1] * np.uint64(256) + wide[2:] + np.uint64(1)) * _MIX
    sums = np.add.reduceat(triples ^ (triples >> np.uint64(29)), edges)[::2] if len(edges) else np.zeros(0, np.uint64)
    values, seen, word = np.unique(sums, return_index=True, return_inverse=True)

    lengths = (ends - starts)[seen]
    first = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) + np.repeat(starts[seen] - first, lengths)
    left = np.repeat(ends[seen], lengths) - at
    six = np.zeros(len(at), np.uint64)
    for place in range(-1, 5):
        # six bytes from the one before, none of them beyond the blank after the word
        six = six * np.uint64(257) + np.where(place <= left, wide[at + place] + np.uint64(1), np.uint64(0))
    grams = np.stack([triples[at], (six + np.uint64(7)) * _MIX], axis=1) >> shift

    bounds = np.cumsum([1, *(len(text) + 1 for text in texts)])
    begin = np.searchsorted(starts, bounds)
    begin, end = begin[:-1], begin[1:]
    count = np.maximum(0, -(-(end - begin - WINDOW) // STEP)) + 1
    head = np.cumsum(count) - count
    start = np.repeat(begin, count) + (np.arange(count.sum()) - np.repeat(head, count)) * STEP
    place = start[:, None] + np.arange(WINDOW)
    word = np.r_[word, len(values)]
    windows = word[np.where(place < np.repeat(end, count)[:, None], place, len(word) - 1)]
    return Reading((values * _MIX >> shift).astype(np.int64), grams.astype(np.int64), first, windows, head)


def new_network() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(11)
    shapes = {"words": (1 << BITS, SIZE), "grams": (1 << BITS, SIZE), "look": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
    for way in "<>":
        shapes |= {"in" + way: (SIZE, 3 * HIDDEN), "start" + way: (3 * HIDDEN,), "gates" + way: (HIDDEN, 2 * HIDDEN), "new" + way: (HIDDEN, HIDDEN)}
    spread = {"words": 0.02, "grams": 0.02, "bias": 0.0}
    return {name: (rng.normal(size=shape) * spread.get(name, 0.3)).astype(np.float32) for name, shape in shapes.items()}


def word_vectors(net: dict[str, np.ndarray], reading: Reading) -> np.ndarray:
    """Vector of every distinct word, and zeros for the end of a text."""
    if not len(reading.words):
        return np.zeros((1, SIZE), np.float32)
    letters = net["grams"][reading.grams[:, 0]] + net["grams"][reading.grams[:, 1]]
    counts = np.diff(np.r_[reading.first, len(letters)])[:, None].astype(np.float32)
    return np.vstack([net["words"][reading.words] + np.add.reduceat(letters, reading.first) / counts, np.zeros((1, SIZE), np.float32)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) + np.float32(0.5) * np.tanh(np.float32(0.5) * x)


def run_network(net: dict[str, np.ndarray], vectors: np.ndarray, windows: np.ndarray, steps: dict | None = None) -> np.ndarray:
    """Log-odds of every window; ``steps`` is filled with what the way back needs."""
    n = len(windows)
    states = np.zeros((WINDOW, n, 2 * HIDDEN), np.float32)
    for side, way in enumerate("<>"):
        inputs = vectors @ net["in" + way] + net["start" + way]
        state = np.zeros((n, HIDDEN), np.float32)
        for place in range(WINDOW) if way == ">" else range(WINDOW - 1, -1, -1):
            given = inputs[windows[:, place]]
            gates = _sigmoid(given[:, : 2 * HIDDEN] + state @ net["gates" + way])
            take, keep = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN :] + (keep * state) @ net["new" + way])
            if steps is not None:
                steps[way, place] = state, take, keep, new
            state = state + take * (new - state)
            states[place, :, side * HIDDEN : (side + 1) * HIDDEN] = state
    look = states @ net["look"] - 1e9 * (windows.T == len(vectors) - 1)
    share = np.exp(look - look.max(axis=0))
    share /= share.sum(axis=0)
    pooled = (share[..., None] * states).sum(axis=0)
    if steps is not None:
        steps |= {"states": states, "share": share, "pooled": pooled}
    return pooled @ net["out"] + net["bias"]


def add_rows(target: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each of ``values`` to its row of ``target``; rows may repeat."""
    if len(rows):
        order = np.argsort(rows, kind="stable")
        rows = rows[order]
        first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        target[rows[first]] += np.add.reduceat(values[order], first)


def letters_of(reading: Reading, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``grams`` of some distinct words, word after word, and how many each has."""
    counts = np.diff(np.r_[reading.first, len(reading.grams)])[words]
    return np.arange(counts.sum()) + np.repeat(reading.first[words] - np.cumsum(counts) + counts, counts), counts


def gradients(net: dict[str, np.ndarray], reading: Reading, vectors: np.ndarray, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the mean logistic loss of some windows."""
    steps: dict = {}
    odds = run_network(net, vectors, windows, steps)
    states, share, pooled = steps["states"], steps["share"], steps["pooled"]
    error = ((_sigmoid(odds) - labels) / len(labels)).astype(np.float32)
    slopes = {name: np.zeros_like(value) for name, value in net.items()}
    slopes["bias"] += error.sum()
    slopes["out"] = error @ pooled
    back = np.outer(error, net["out"])
    pull = share * ((states - pooled) * back).sum(axis=2)
    slopes["look"] = np.tensordot(pull, states, 2)
    towards = share[..., None] * back + pull[..., None] * net["look"]
    to_inputs = np.zeros((WINDOW, len(windows), SIZE), np.float32)
    for side, way in enumerate("<>"):
        carried = np.zeros((len(windows), HIDDEN), np.float32)
        for place in range(WINDOW - 1, -1, -1) if way == ">" else range(WINDOW):
            state, take, keep, new = steps[way, place]
            carried = carried + towards[place, :, side * HIDDEN : (side + 1) * HIDDEN]
            to_new = carried * take * (1 - new * new)
            to_kept = to_new @ net["new" + way].T
            to_gates = np.hstack([carried * (new - state) * take * (1 - take), to_kept * state * keep * (1 - keep)])
            slopes["new" + way] += (keep * state).T @ to_new
            slopes["gates" + way] += state.T @ to_gates
            given = np.hstack([to_gates, to_new])
            slopes["in" + way] += vectors[windows[:, place]].T @ given
            slopes["start" + way] += given.sum(axis=0)
            to_inputs[place] += given @ net["in" + way].T
            carried = carried * (1 - take) + to_kept * keep + to_gates @ net["gates" + way].T
    to_vectors = np.zeros_like(vectors)
    add_rows(to_vectors, windows.T.ravel(), to_inputs.reshape(-1, SIZE))
    used = np.unique(windows[windows < len(reading.words)])
    letters, counts = letters_of(reading, used)
    add_rows(slopes["words"], reading.words[used], to_vectors[used])
    spread = np.repeat(to_vectors[used] / np.maximum(counts, 1)[:, None], counts, axis=0)
    add_rows(slopes["grams"], reading.grams[letters].T.ravel(), np.vstack([spread, spread]))
    return slopes


def train(texts: list[bytes], labels: list[int], epochs: int = 6, rate: float = 0.02, group: int = 64) -> dict[str, np.ndarray]:
    """Fit a network to texts marked 0 or 1, by Adam steps over groups of texts."""
    net = new_network()
    if not texts:
        return net
    marks = np.array(labels, np.float32)
    groups = [(read_texts(texts[i : i + group]), marks[i : i + group]) for i in range(0, len(texts), group)]
    start_from_counts(net, groups)
    mean, square = ({name: np.zeros_like(value) for name, value in net.items()} for _ in range(2))
    rng, step = np.random.default_rng(12), 0
    for epoch in range(epochs):
        for n in rng.permutation(len(groups)):
            reading, own = groups[n]
            vectors = word_vectors(net, reading)
            worst = worst_windows(run_network(net, vectors, reading.windows), reading.texts)
            slopes = gradients(net, reading, vectors, reading.windows[worst], own)
            step += 1
            for name, slope in slopes.items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope * slope - square[name])
                size = np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6
                net[name] -= (SLOW if name in ("words", "grams") else 1) * rate * (1 - epoch / epochs) * mean[name] / (1 - 0.9**step) / size
    return net


def start_from_counts(net: dict[str, np.ndarray], groups: list[tuple[Reading, np.ndarray]]) -> None:
    """Let the first component of every vector begin as the log-odds of texts with that word or sequence."""
    totals = np.array([sum((own == mark).sum() for _, own in groups) for mark in (0, 1)])
    for name in ("words", "grams"):
        seen = np.zeros((2, 1 << BITS))
        for reading, own in groups:
            text = np.repeat(np.arange(len(own)), np.diff(np.r_[reading.texts, len(reading.windows)]))
            pairs = np.unique(text[:, None] * (len(reading.words) + 1) + reading.windows)
            text, word = np.divmod(pairs, len(reading.words) + 1)
            text, word = text[word < len(reading.words)], word[word < len(reading.words)]
            if name == "words":
                bucket = reading.words[word]
            else:
                letters, counts = letters_of(reading, word)
                text, bucket = np.repeat(text, 2 * counts), reading.grams[letters].ravel()
            text, bucket = np.divmod(np.unique(text * (1 << BITS) + bucket), 1 << BITS)
            for mark in (0, 1):
                seen[mark] += np.bincount(bucket[own[text] == mark], minlength=1 << BITS)
        clean, toxic = seen + DOUBT * totals[:, None] / totals.sum()
        net[name][:, 0] += np.log(toxic / clean * totals[0] / totals[1]) / 2


def worst_windows(odds: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The window with the highest log-odds of every text."""
    text = np.repeat(np.arange(len(texts)), np.diff(np.r_[texts, len(odds)]))
    order = np.lexsort((-odds, text))
    return order[texts]


def pieces(text: str | None) -> Iterator[bytes]:
    """A text in lower case, cut into blocks that share their last kilobyte, so that no run of words is parted."""
    raw = (text or "").lower().encode()
    yield raw[:BLOCK]
    for start in range(BLOCK, len(raw), BLOCK):
        yield raw[start - 1024 : start + BLOCK]


def score_texts(net: dict[str, np.ndarray], texts: list[str | None]) -> np.ndarray:
    """Log-odds of the worst window of every text."""
    worst = np.full(len(texts), -np.inf)
    waiting: list[tuple[int, bytes]] = []

    def flush() -> None:
        reading = read_texts([piece for _, piece in waiting])
        vectors = word_vectors(net, reading)
        odds = np.concatenate([run_network(net, vectors, reading.windows[i : i + 2048]) for i in range(0, len(reading.windows), 2048)])
        np.maximum.at(worst, [n for n, _ in waiting], np.maximum.reduceat(odds, reading.texts))
        waiting.clear()

    size = 0
    for n, text in enumerate(texts):
        for piece in pieces(text):
            waiting.append((n, piece))
            size += len(piece)
            if size >= BLOCK:
                flush()
                size = 0
    if waiting:
        flush()
    return worst


def held_out(id_col: str) -> Column:
    """Whether a document is kept away from training: one in three, by its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The network learned from all rows (text, toxic) of a task; nothing unless both marks occur."""
    texts, marks = [], []
    for batch in batches:
        texts += [(text or "").lower().encode() for text in batch.column(0).to_pylist()]
        marks += batch.column(1).to_pylist()
    if len(set(marks)) == 2:
        net = train(texts, marks)
        yield pa.RecordBatch.from_pydict({"name": list(net), "value": [value.tobytes() for value in net.values()]})


def score_toxicity(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 6_000, sample_chars: int = 10_000, threshold: float = 0.7
) -> DataFrame:
    """One row per document: ``held_out``, ``score`` and ``predicted``.

    Trains on at most ``sample_rows`` labelled documents of at most
    ``sample_chars`` characters, none of them held out; scores every document's
    whole text.  The text alone decides the score.  NULL and empty texts are
    scored as one empty window; without labels of both kinds every score is
    0.5.  Rows that repeat an id are each scored.
    """
    spark = docs.sparkSession
    marked = labels.filter(F.col("toxic").isin(0, 1) & ~held_out("doc_id"))
    marked = marked.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # chosen by id first, so that no other texts are moved; at most sample_rows ids
    chosen = F.broadcast(marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    texts = docs.select("doc_id", F.col("text").cast("string")).filter(F.length("text") <= sample_chars)
    sample = texts.join(chosen, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(sample_rows)
    # the sample is bounded, so one task can learn from it
    learned = sample.select("text", "toxic").coalesce(1).mapInArrow(_fit, "name string, value binary").collect()
    shapes = {name: value.shape for name, value in new_network().items()}
    shared = spark.sparkContext.broadcast({x.name: np.frombuffer(x.value, np.float32).reshape(shapes[x.name]) for x in learned})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = np.zeros(batch.num_rows)
            if shared.value and batch.num_rows:
                odds = score_texts(shared.value, batch.column(2).to_pylist())
            scores = pa.array(1 / (1 + np.exp(-odds)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], scores], ["doc_id", "held_out", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), held_out("doc_id").alias("held_out"), F.col("text").cast("string"))
    scored = rows.mapInArrow(score, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
