"""Secrets in texts: known forms, and strings that pass for random.

Known forms are matched by pattern.  Further strings get an encoding from
their letters, and a battery of tests compares them with random symbols of
that encoding: chi-squared uniformity over the alphabet, runs above and below
its middle, and serial correlation.  Strings shown not to be random, with the
false-discovery rate controlled among strings of like length, are ordinary;
the others are reported.  Everything runs in DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import read_table, stored

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A run of these is matched whole, so the least length can stand in the pattern.
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "random")
# Strings long enough to be a key; those with a digit among their letters are tested.
CANDIDATE = "[A-Za-z0-9+/_-]{20,}"
# Spans are put together in groups of this many, so that work grows with their number.
GROUP = 512
# Inferred encodings: pattern, alphabet.  Strings in one case are read without
# separators; what then has under 16 symbols, such as a ruled line, is no key.
ENCODINGS = {
    "hex": ("^(?:[0-9a-f]{16,}|[0-9A-F]{16,})$", "0123456789ABCDEF"),
    "base32": ("^[A-Z2-7]{16,}$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    "lower36": ("^[0-9a-z]{16,}$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    "upper36": ("^[0-9A-Z]{16,}$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "base64": (
        "^(?=.*[A-Z])(?=.*[a-z]).+$",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    ),
}
_MARK, _OTHER = "\x01", "\x02"


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs (start, end, found), in code points."""
    return F.transform(F.filter(_parts(text, pattern), lambda part: part["match"]), _span)


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _span(part: Column) -> Column:
    return F.struct(part["start"].alias("start"), part["end"].alias("end"), part["found"].alias("found"))


def _parts(text: Column, pattern: str) -> Column:
    """The whole text as structs (start, end, found, match), matches and what lies between by turns."""
    marked = F.split(F.regexp_replace(text, pattern, f"{_MARK}$0{_MARK}"), _MARK, -1)
    none = F.array().cast("array<struct<start:int,end:int,found:string,match:boolean>>")

    def add(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece["part"])
        # every second part is a match; the groups have an even size
        part = F.struct(
            state["at"].alias("start"), end.alias("end"), piece["part"].alias("found"), (piece["n"] % 2 == 1).alias("match")
        )
        return F.struct(end.alias("at"), F.concat(state["parts"], F.array(part)).alias("parts"))

    def add_group(state: Column, group: Column) -> Column:
        pieces = F.transform(group, lambda part, n: F.struct(part.alias("part"), n.alias("n")))
        start = F.struct(state["at"].alias("at"), none.alias("parts"))
        return _once(
            F.aggregate(pieces, start, add),
            lambda added: F.struct(
                added["at"].alias("at"), F.concat(state["groups"], F.array(added["parts"])).alias("groups")
            ),
        )

    groups = _once(
        marked,
        lambda parts: F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(GROUP)), lambda first: F.slice(parts, first, GROUP)),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,end:int,found:string,match:boolean>>>").alias("groups"))
    return F.flatten(F.aggregate(groups, start, add_group, lambda state: state["groups"]))


def find_secrets(docs: DataFrame, false_discovery: float = 0.05) -> DataFrame:
    """One row per document: spans of secrets by kind, base kinds and ``random``.

    ``spans`` holds structs (start, kind, end), kinds numbered as in ``KINDS``,
    offsets in code points.  Random strings inside a base span are not repeated.
    ``false_discovery`` is the accepted share of random strings among those
    called ordinary.  NULL and empty texts have no spans; ids may repeat.
    """
    # the mark must not occur in a text; no pattern matches it or its stand-in
    text = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), _MARK, _OTHER)
    rows = docs.select(F.col("doc_id"), text.alias("text"))
    secret = F.regexp_extract
    rows = rows.select(
        "doc_id",
        F.filter(matches(F.col("text"), ASSIGN), lambda m: F.length(secret(m["found"], ASSIGN, 2)) >= 12).alias("assign"),
        matches(F.col("text"), ACCESS).alias("access"),
        matches(F.col("text"), HEX).alias("hex"),
        _candidates(F.col("text")).alias("random"),
    )
    base = F.concat(*[F.transform(kind, _placed(number)) for number, kind in enumerate(KINDS[:3])])
    rows = rows.select("doc_id", F.array_sort(base).alias("base"), "random")
    tested = F.transform(F.filter(F.transform("random", _encoded), lambda m: m["as"].isNotNull()), _tested)
    rows = stored(rows.select("doc_id", "base", tested.alias("tested")), "secret_candidates")
    limits = _ordinary_limits(rows.select(F.explode("tested").alias("t")).select("t.*"), false_discovery)
    random = F.filter("tested", lambda m: m["p"] > F.coalesce(F.element_at(limits, m["band"]), F.lit(0.0)))
    spans = F.concat("base", F.transform(random, _placed(KINDS.index("random"))))
    return rows.select("doc_id", F.array_sort(spans).alias("spans"))


def _candidates(text: Column) -> Column:
    """Strings to test: those outside assignments that are not known forms as a whole."""

    def inside(part: Column) -> Column:
        known = part["match"] & (F.length(F.regexp_extract(part["found"], ASSIGN, 2)) >= 12)
        found = F.filter(
            matches(part["found"], CANDIDATE),
            lambda m: m["found"].rlike("[0-9]") & ~m["found"].rlike(f"^(?:{ACCESS}|{HEX})$"),
        )
        moved = F.transform(
            found,
            lambda m: F.struct(
                (m["start"] + part["start"]).alias("start"), (m["end"] + part["start"]).alias("end"), m["found"].alias("found")
            ),
        )
        return F.when(~known, moved).otherwise(F.array().cast("array<struct<start:int,end:int,found:string>>"))

    return F.flatten(F.transform(_parts(text, ASSIGN), inside))


def _placed(kind: int) -> Callable[[Column], Column]:
    """Turns a match into a span of ``kind`` that sorts by place."""
    return lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"))


def _encoded(match: Column) -> Column:
    """(start, end, value, as) of a match: its symbols, and their encoding and alphabet or NULL."""
    mixed = match["found"].rlike("[A-Z]") & match["found"].rlike("[a-z]")
    value = F.when(mixed, F.translate(match["found"], "-_", "+/")).otherwise(F.translate(match["found"], "+/_-", ""))
    found = F.lit(None).cast("struct<encoding:string,alphabet:string>")
    for name, (pattern, alphabet) in reversed(ENCODINGS.items()):
        found = F.when(value.rlike(pattern), F.struct(F.lit(name).alias("encoding"), F.lit(alphabet).alias("alphabet"))).otherwise(found)
    return F.struct(match["start"].alias("start"), match["end"].alias("end"), value.alias("value"), found.alias("as"))


def _tested(match: Column) -> Column:
    """(start, end, band, p) of a match with its encoding."""
    encoding, alphabet = match["as"]["encoding"], match["as"]["alphabet"]
    symbols = F.when(encoding == "hex", F.upper(match["value"])).otherwise(match["value"])
    band = F.concat(encoding, F.lit("-"), F.floor(F.log2(F.length(symbols))).cast("string"))
    return F.struct(match["start"].alias("start"), match["end"].alias("end"), band.alias("band"), randomness(symbols, alphabet).alias("p"))


def randomness(value: Column, alphabet: Column) -> Column:
    """Probability that random symbols of ``alphabet`` look as regular as ``value``."""
    k, n = F.length(alphabet).cast("double"), F.length(value).cast("double")
    symbols = F.split(value, "")
    codes = F.transform(symbols, lambda c: F.position(c, alphabet) - F.lit(1.0))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    # chi-squared of the symbol counts, against its exact mean and variance
    squares = total(F.transform(F.array_distinct(symbols), lambda c: F.pow(n - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0))))
    uniform = _upper_tail((squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n))
    # runs of symbols from the upper or the lower half of the alphabet
    pairs = F.arrays_zip(F.slice(codes, 1, F.size(codes) - 1).alias("a"), F.slice(codes, 2, F.size(codes) - 1).alias("b"))
    high = total(F.transform(codes, lambda c: (c >= k / 2).cast("double")))
    changes = total(F.transform(pairs, lambda x: ((x["a"] >= k / 2) != (x["b"] >= k / 2)).cast("double")))
    mean = 2 * high * (n - high) / n
    spread = F.sqrt(F.greatest(mean * (mean - 1) / (n - 1), F.lit(1e-9)))
    runs = 2 * _upper_tail(F.abs(changes - mean) / spread)
    # correlation of each symbol with the next
    middle, variance = (k - 1) / 2, (k * k - 1) / 12
    product = total(F.transform(pairs, lambda x: (x["a"] - middle) * (x["b"] - middle)))
    serial = 2 * _upper_tail(F.abs(product) / (variance * F.sqrt(n - 1)))
    # Fisher's combination of three tests: chi-squared with six degrees of freedom
    h = -(F.log(uniform) + F.log(F.least(runs, F.lit(1.0))) + F.log(F.least(serial, F.lit(1.0))))
    return F.exp(-h) * (1 + h + h * h / 2)


def _upper_tail(z: Column) -> Column:
    """Normal tail probability by a logistic approximation, right to about 0.0002."""
    z = F.greatest(F.least(z, F.lit(8.0)), F.lit(-8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _ordinary_limits(tested: DataFrame, rate: float) -> Column:
    """For each band of encoding and length, the p-value up to which strings are ordinary.

    Benjamini-Hochberg over p-values counted in steps of a hundredth of a
    decade, so the table has a bounded number of rows per band.
    """
    step = F.floor(F.log10(F.greatest("p", F.lit(1e-12))) * 100)
    counted = tested.groupBy("band", step.alias("step")).count()
    upto = Window.partitionBy("band").orderBy("step")
    ranked = counted.select(
        "band",
        F.pow(F.lit(10.0), (F.col("step") + 1) / 100).alias("p"),
        F.sum("count").over(upto).alias("rank"),
        F.sum("count").over(Window.partitionBy("band")).alias("all"),
    )
    limits = ranked.filter(F.col("p") <= rate * F.col("rank") / F.col("all")).groupBy("band").agg(F.max("p")).collect()
    pairs = [F.lit(x) for row in limits for x in row]
    return F.create_map(*pairs) if pairs else F.create_map().cast("map<string,double>")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and spans of the secrets in every document."""
    found = find_secrets(read_table(spark, folder, "documents"))
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, number))).cast("long").alias(f"n_{kind}")
        for number, kind in enumerate(KINDS[:3])
    ]
    base = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
