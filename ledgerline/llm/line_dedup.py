"""Removal of repeated lines, exact or one edit apart, across all documents.

The lines that can have a partner one edit away are found first: one edit
leaves the first or the second half of a line as it was, so both lines share
the hash of a half.  Only those lines form their deletion neighbourhood: the
line itself and every variant with one character left out.  Lines one edit
apart share a variant; equal variants are joined and the edit distance is
verified.  Long lines form it stretch by stretch, with one hash for all that
stands around a stretch, so the work grows with a line's length, not with its
square.  Everything runs in DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import read_table, stored

# Shared halves are looked up by broadcast up to this many rows of 8 bytes;
# beyond it the same join shuffles.
BROADCAST_ROWS = 4_000_000
# Halves are compared at multiples of this many characters, so that lines
# whose lengths differ by one are cut at the same place.
GRID = 8
# Characters are left out within stretches of one to two times this length.
BLOCK = 64


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with every line removed that repeats an earlier line.

    A line repeats another if at most one character is inserted, deleted or
    replaced; blanks at either end do not count.  Lines under ``min_chars``
    characters only repeat equal ones, since one edit can make another word of
    them; blank lines are layout and stay.  Earlier means a smaller id, then a
    smaller line number.  Documents all stay, with the same columns; one left
    without lines has an empty text, NULL texts stay NULL.  Rows equal in id and
    text count as one document; NULL ids come first.
    """
    lines = _lines(docs, id_col, text_col)
    repeated = lines.groupBy("line_id").agg(F.min("at").alias("keep"), F.max("at").alias("last"))
    repeated = repeated.filter("keep != last").select("line_id", "keep", F.lit(False).alias("near"))
    near = _near_repeats(lines.filter(F.length("line") >= min_chars)).select("line_id", F.lit(None).cast(repeated.schema["keep"].dataType), F.lit(True))
    drops = repeated.union(near).groupBy("line_id").agg(F.min("keep").alias("keep"), F.max("near").alias("near"))
    removed = (
        lines.select("line_id", "at")
        .join(drops, "line_id")
        .filter("near or at != keep")
        .groupBy(F.col("at.doc").alias("_doc"))
        .agg(F.collect_set("at.n").alias("_removed"))
    )
    text = F.col(text_col)
    kept = F.array_join(
        F.filter(F.split(text, "\n", -1), lambda line, n: ~F.array_contains("_removed", n)), "\n"
    )
    return (
        docs.withColumn("_doc", _doc_key(id_col, text_col))
        .join(removed.hint("shuffle_hash"), "_doc", "left")
        .withColumn(text_col, F.when(F.col("_removed").isNull(), text).otherwise(kept))
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )


def _doc_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(id_col, text_col)


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows (line, line_id, at): the trimmed lines that are not blank, and where they stand."""
    split = docs.select(
        F.col(id_col).alias("id"),
        _doc_key(id_col, text_col).alias("doc"),
        F.posexplode(F.split(text_col, "\n", -1)).alias("n", "raw"),
    )
    return (
        split.select(F.struct("id", "doc", "n").alias("at"), F.trim("raw").alias("line"))
        .filter(F.col("line").rlike(r"(?U)\S"))
        .withColumn("line_id", F.xxhash64("line"))
    )


def _half_keys() -> Column:
    """Hashes of the first and second half of ``line``, and where each half is cut."""
    n = F.length("line")
    half = (n / 2).cast("int")
    cut = half - half % GRID
    # a line one longer may be cut one step further on, so the boundary case has both cuts
    cuts = F.when((half % GRID == 0) & (half > GRID), F.array(cut, cut - GRID)).otherwise(F.array(cut))
    return F.flatten(
        F.transform(
            cuts,
            lambda c: F.array(
                F.struct(F.xxhash64(F.lit(1), c, F.substring("line", F.lit(1), c)).alias("key"), c.alias("first"), n.alias("last")),
                F.struct(F.xxhash64(F.lit(2), c, F.substring("line", n - c + 1, c)).alias("key"), F.lit(0).alias("first"), (n - c).alias("last")),
            ),
        )
    )


def _near_repeats(lines: DataFrame) -> DataFrame:
    """Ids of the lines that have an earlier line exactly one edit away."""
    halves = lines.select("line", "line_id", "at", F.explode(_half_keys()).alias("half"))
    shared = stored(
        halves.groupBy("half.key").agg(F.min("line_id").alias("a"), F.max("line_id").alias("b"))
        .filter("a != b")
        .select("key"),
        "shared_halves",
    )
    if shared.count() <= BROADCAST_ROWS:
        shared = F.broadcast(shared)
    met = stored(
        halves.join(shared, F.col("half.key") == shared.key, "left_semi").select(
            "line", "line_id", "at", "half.*", F.length("line").alias("n")
        ),
        "lines_sharing_a_half",
    )
    # one edit changes the length by one at most: partners meet at n or n + 1
    lengths = met.select("line_id", "key", F.explode(F.array("n", F.col("n") + 1)).alias("n"))
    partners = lengths.groupBy("key", "n").agg(F.min("line_id").alias("a"), F.max("line_id").alias("b"))
    partners = partners.filter("a != b").select("key", "n")
    partners = partners.union(partners.select("key", F.col("n") - 1)).distinct()
    # the edit lies outside the shared half: after `first`, up to `last`
    near = stored(
        met.join(partners, ["key", "n"], "left_semi")
        .groupBy("line", "line_id")
        .agg(F.min("at").alias("at"), F.min("first").alias("first"), F.max("last").alias("last")),
        "lines_with_partners",
    )
    variants = _deletion_neighbourhoods(near)
    met = variants.groupBy("variant").agg(F.min("line_id").alias("a"), F.max("line_id").alias("b"))
    joined = stored(variants.join(met.filter("a != b").select("variant"), "variant"), "equal_variants")
    # lines with the same place left out differ there alone; a whole line
    # equals another's variant if one character was inserted
    line = F.struct("at", "line_id", "cut")
    same_cut = joined.groupBy("variant", "cut").agg(F.min(line).alias("same"))
    other = same_cut.groupBy("variant").agg(
        F.min(F.when(F.col("cut") == 0, F.col("same"))).alias("whole"),
        F.min(F.when(F.col("cut") > 0, F.col("same"))).alias("shorter"),
    )
    pairs = (
        joined.join(same_cut, ["variant", "cut"])
        .join(other, "variant")
        .select(
            "line_id", "at", "cut",
            F.explode(F.array("same", F.when(F.col("cut") == 0, F.col("shorter")).otherwise(F.col("whole")))).alias("e"),
        )
        .filter("e.at < at")
        .groupBy("line_id", F.col("e.line_id").alias("earlier_id"))
        .agg(F.min(F.struct("cut", F.col("e.cut").alias("earlier_cut"))).alias("cuts"))
    )
    texts = near.select("line_id", "line")
    earlier = near.select(F.col("line_id").alias("earlier_id"), F.col("line").alias("earlier"))
    # different lines that are equal without those characters are one edit apart
    return (
        pairs.join(texts, "line_id")
        .join(earlier, "earlier_id")
        .filter(F.col("line") != F.col("earlier"))
        .filter(_without("line", "cuts.cut") == _without("earlier", "cuts.earlier_cut"))
        .select("line_id")
        .distinct()
    )


def _without(text: str, cut: str) -> Column:
    """``text`` without its character at ``cut``, or all of it where that is 0."""
    shorter = F.concat(F.substring(text, F.lit(1), F.col(cut) - 1), F.substring(text, F.col(cut) + 1, F.length(text)))
    return F.when(F.col(cut) == 0, F.col(text)).otherwise(shorter)


def _deletion_neighbourhoods(near: DataFrame) -> DataFrame:
    """Rows (line_id, at, variant, cut): each line (cut 0) and it without the character at ``cut``.

    Stretch k of 0 to ``blocks`` begins after k blocks from the line's start and
    ends ``blocks`` - k blocks before its end.  A variant is the hash of what
    stands before the stretch, of what follows it, and of the stretch itself.
    """
    n = F.length("line")
    whole_blocks = lambda size: F.greatest(F.floor(size / BLOCK).cast("int") - 1, F.lit(0))
    # a line one shorter may have a block less, so the boundary case is cut both ways
    blocks = F.array_distinct(F.array(whole_blocks(n), whole_blocks(n - 1)))
    cut_up = lambda text: F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    chained = lambda parts: F.aggregate(
        parts, F.array(F.lit(0).cast("long")), lambda done, part: F.concat(done, F.array(F.xxhash64(F.element_at(done, -1), part)))
    )
    parts = near.select("*", n.alias("n"), F.explode(F.when(n % BLOCK == 0, blocks).otherwise(F.array(whole_blocks(n)))).alias("blocks"))
    parts = parts.withColumn("size", F.col("n") - F.col("blocks") * BLOCK).select(
        "line_id", "at", "first", "last", "blocks", "size",
        cut_up(F.col("line")).alias("parts"),
        cut_up(F.substring("line", F.col("size") + 1, F.col("n"))).alias("ends"),
    )
    hashed = parts.select(
        "*", chained(F.slice("parts", F.lit(1), F.col("blocks"))).alias("before"), chained(F.reverse("ends")).alias("after")
    )
    stretch = lambda k: F.struct(
        F.xxhash64("blocks", k, F.get("before", k), F.get("after", F.col("blocks") - k)).alias("around"),
        F.substring(F.concat(F.get("parts", k), F.coalesce(F.get("parts", k + 1), F.lit(""))), F.lit(1), F.col("size")).alias("text"),
        (k * BLOCK).alias("start"),
        F.when(k < F.col("blocks"), BLOCK).otherwise(F.col("size")).alias("end"),
    )
    place = lambda at: F.least(F.floor(F.col(at) / BLOCK).cast("int"), F.col("blocks"))
    stretches = hashed.select(
        "line_id", "at", "first", "last", F.explode(F.transform(F.sequence(place("first"), place("last")), stretch)).alias("s")
    ).select("line_id", "at", "first", "last", "s.*")
    low = F.greatest(F.col("first") - F.col("start") + 1, F.lit(1))
    high = F.least(F.col("last") - F.col("start"), F.col("end"))
    cuts = F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))
    without = lambda i: F.concat(F.substring("text", F.lit(1), i - 1), F.substring("text", i + 1, F.lit(2 * BLOCK)))
    whole = F.struct(F.xxhash64("around", "text").alias("variant"), F.lit(0).alias("cut"))
    shorter = F.transform(
        cuts, lambda i: F.struct(F.xxhash64("around", without(i)).alias("variant"), (F.col("start") + i).alias("cut"))
    )
    return stretches.select("line_id", "at", F.explode(F.concat(F.array(whole), shorter)).alias("v")).select(
        "line_id", "at", "v.variant", "v.cut"
    )


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one."""
    docs = read_table(spark, folder, "documents")
    return remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
