"""Document fingerprints from closed syncmers over characters.

A closed syncmer is a run of ``K`` characters whose smallest hash, among
those of all stretches of ``PART`` characters in it, is that of the first or
last stretch.  Whether a run is chosen depends on the run alone, not on its
surroundings, so two documents that share a passage choose the same anchors
in it, at the same distances.

A fingerprint holds anchors with their positions.  It keeps those whose
smallest hash is in the lowest share of all hashes.  That share falls smoothly
as texts grow, from all of them for the shortest texts to ``LEAST``, so one
more character never changes a fingerprint much.  Two texts are compared by
the anchors that the smaller of their shares keeps.

Everything is Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeriform.llm.common import given, stored, text_or_empty

PART, PARTS = 6, 11
K = PART + PARTS - 1
#: A text with n stretches keeps the lowest ``ENDS`` / n of all hashes, but no less than ``LEAST``.
ENDS, LEAST = 40, 1 / 64


def rank(value: Column) -> Column:
    """A hash's place among all signed 32-bit integers in 4,096 steps, which take less room: from -2048 to 2047."""
    return F.shiftright(value, 20).cast("smallint")


def highest(parts: Column) -> Column:
    """The highest hash that a text with so many stretches keeps, the last one of its rank."""
    share = F.greatest(F.lit(LEAST), F.least(F.lit(1.0), F.lit(float(ENDS)) / parts))
    return (F.ceil(share * 4096) * 2**20 - 2**31 - 1).cast("int")


def is_syncmer(run: Column) -> Column:
    return F.array_min(run) == F.least(run[0], F.element_at(run, -1))


def anchors(text: Column) -> Column:
    """A text's anchors by position: structs of ``at`` (characters from 0), ``low``, ``top`` and ``anchor`` (its hash).

    ``low`` is the rank of the anchor's smallest hash and ``top`` the highest
    that the text keeps.  A text without an anchor has the hash of the whole of it,
    and one without words has none.
    """
    parts = F.transform(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{PART}}}))"), F.lit(1)), lambda p: F.hash(p))

    def chosen(hashes: Column, top: Column) -> Column:
        # A run is chosen by its first or last part, so only runs that start or end with a low one are looked at.
        ends = F.filter(F.transform(hashes, lambda h, i: F.when(h <= top, i)), lambda i: i.isNotNull())
        starts = F.array_sort(F.array_distinct(F.flatten(F.transform(ends, lambda i: F.array(i, i - (PARTS - 1))))))
        inside = F.filter(starts, lambda i: (i >= 0) & (i <= F.size(hashes) - PARTS))
        runs = F.transform(inside, lambda i: F.struct(i.alias("at"), F.slice(hashes, i + 1, PARTS).alias("run")))
        # Either end of a run may have made it a candidate; the text keeps it if its smallest hash is low.
        kept = F.filter(runs, lambda r: is_syncmer(r["run"]) & (F.array_min(r["run"]) <= top))
        return F.transform(kept, lambda r: F.struct(r["at"].alias("at"), rank(F.array_min(r["run"])).alias("low"), rank(top).alias("top"), F.hash(r["run"]).alias("anchor")))

    whole = F.array(F.struct(F.lit(0).alias("at"), F.lit(-2048).cast("smallint").alias("low"), F.lit(2047).cast("smallint").alias("top"), F.hash(text).alias("anchor")))
    found = given(given(parts, lambda hashes: given(highest(F.greatest(F.size(hashes), F.lit(1))), lambda top: chosen(hashes, top))), lambda x: F.when(F.size(x) > 0, x).otherwise(whole))
    return F.when(text.rlike(r"\S"), found).otherwise(F.slice(whole, 1, 0))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint in base64: for each anchor its position and its hash, four bytes each."""
    digits = lambda n: F.right(F.lpad(F.hex(n), F.lit(8), F.lit("0")), F.lit(8))
    return F.base64(F.unhex(F.array_join(F.transform(fingerprint, lambda a: F.concat(digits(a["at"]), digits(a["anchor"]))), "")))


def packed(fingerprint: Column) -> Column:
    """A fingerprint as one array for each field of its anchors, which take less room in a shuffle than structs."""
    field = lambda f, name: F.transform(f, lambda a: a[name]).alias(name)
    # All anchors of a text have the same ``top``.
    return given(fingerprint, lambda f: F.struct(field(f, "at"), field(f, "low"), F.get(f, F.lit(0))["top"].alias("top"), field(f, "anchor")))


def unpacked(arrays: Column) -> Column:
    """The fingerprint that :func:`packed` was given."""
    at = lambda name, i: F.get(arrays[name], i).alias(name)
    return F.transform(arrays["at"], lambda _, i: F.struct(at("at", i), at("low", i), arrays["top"].alias("top"), at("anchor", i)))


def placed(fingerprint: Column) -> Column:
    """A hash for each anchor together with the one before it and the distance between both."""
    before = lambda i: F.get(fingerprint, i - 1)
    return F.array_distinct(F.transform(fingerprint, lambda a, i: F.xxhash64(a["anchor"], before(i)["anchor"], a["at"] - F.coalesce(before(i)["at"], F.lit(0)))))


def likeness(a: Column, b: Column) -> Column:
    """Share of anchors that two texts have in common at the same distances, from 0 to 1.

    Twice the shared anchors are set against the anchors of both, so that a
    text half of which was replaced comes out near a half.  Anchors that one of the
    texts is too long to keep count in neither.  Two texts without words are alike.
    """
    top = F.least(F.get(a, F.lit(0))["top"], F.get(b, F.lit(0))["top"])
    alike = lambda own: F.filter(own, lambda x: x["low"] <= top)
    both = F.struct(alike(a).alias("a"), alike(b).alias("b"))
    sets = given(both, lambda s: F.struct(placed(s["a"]).alias("a"), placed(s["b"]).alias("b")))
    total = lambda s: F.size(s["a"]) + F.size(s["b"])
    return given(sets, lambda s: F.when(total(s) > 0, 2.0 * F.size(F.array_intersect(s["a"], s["b"])) / total(s)).otherwise((F.size(a) == F.size(b)).cast("double")))


def following(ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``next_id``, the next smaller id; after the smallest comes the largest.

    Ids are laid out by range, so that only each range's smallest id looks
    outside it, into a table with one row for each range.
    """
    laid = stored(ids.select("doc_id").repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "order")
    parts = laid.groupBy("part").agg(F.max("doc_id").alias("top"))
    around = Window.orderBy("part")
    over = F.coalesce(F.lag("top").over(around), F.last("top").over(around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    within = laid.withColumn("next_id", F.lag("doc_id").over(Window.partitionBy("part").orderBy("doc_id")))
    return within.join(parts.select("part", over.alias("over")), "part").select("doc_id", F.coalesce("next_id", "over").alias("next_id"))


def half_replaced(docs: DataFrame) -> DataFrame:
    """Fingerprints of documents before and after their second half is replaced by another's first.

    The other document is the one with the next smaller id.  Returns
    ``doc_id``, ``n_chars``, ``edited_text``, the anchors of the document
    (``own``) and of its edited text (``edited``), and ``near_next``, its
    likeness to the other document.

    Texts are shuffled once, whole.  Their first halves, which the edit keeps,
    are shuffled once more, and so are those that replace the second ones.
    """
    texts = docs.select(F.col("doc_id"), text_or_empty().alias("text"))
    own = stored(texts.select("doc_id", F.length("text").alias("n_chars"), packed(anchors(F.col("text"))).alias("own")), "anchors")
    pairs = following(own).join(own, "doc_id").alias("a").join(own.alias("b"), F.col("a.next_id") == F.col("b.doc_id"))
    both = F.struct(unpacked(F.col("a.own")).alias("a"), unpacked(F.col("b.own")).alias("b"))
    near = given(both, lambda s: likeness(s["a"], s["b"])).alias("near_next")
    pairs = stored(pairs.select("a.doc_id", "a.next_id", F.floor(F.col("a.n_chars") / 2).cast("int").alias("half"), near), "pairs")

    heads = texts.alias("t").join(pairs.alias("p"), F.col("t.doc_id") == F.col("p.next_id"))
    heads = heads.select("p.doc_id", "p.half", "p.near_next", F.left("t.text", F.col("p.half")).alias("head"))
    n_chars = F.length("text")
    kept = texts.select("doc_id", F.left("text", n_chars - F.floor(n_chars / 2).cast("int")).alias("kept"))
    edited = kept.join(heads, "doc_id").join(own, "doc_id").withColumn("edited_text", F.concat("kept", "head"))
    return edited.select("doc_id", "n_chars", "edited_text", unpacked(F.col("own")).alias("own"), anchors(F.col("edited_text")).alias("edited"), "near_next")
