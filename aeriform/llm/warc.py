"""WARC archives: written from pages, read back by following record boundaries.

Writing uses Spark's text writer with the blank lines that end a record as
its line separator, so archives land on any file system that Spark writes.
Pages with an equal payload are stored once; the others revisit it.

Reading splits the files wherever the record magic occurs, which may also be
inside a payload.  Each task emits what it found as candidates: the offset
and, from the header's length field, the record beyond the task's split that
a chain from there leads to.  Pointer jumping from the start of each file
then finds where the chain of real records enters each split, and a second
scan follows it from there; magic that it passes over is text of a payload.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeriform.llm.common import stored, text_or_empty

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """A SHA-1 digest in base32: each 5 of its 40 hexadecimal digits give 4 letters."""
    digits = F.sha1(data)
    group = lambda g: F.conv(F.substring(digits, 5 * g + 1, 5), 16, 10).cast("int")
    letter = lambda g, k: F.substr(F.lit(BASE32), F.shiftright(group(g), 15 - 5 * k).bitwiseAND(F.lit(31)) + 1, F.lit(1))
    return F.concat(*(letter(g, k) for g in range(8) for k in range(4)))


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record for each page; a null page is an empty one.

    Among pages with an equal payload of at least ``least_bytes`` bytes the
    one with the smallest id is a ``response`` and the others are
    ``revisit`` records, which name it and hold no payload.
    """
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"\s", "%20").alias("url"), text_or_empty(html).alias("html"))
    rows = rows.withColumns({"digest": base32_sha1(F.col("html")), "size": F.octet_length("html")})
    repeated = rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = rows.join(stored(repeated, "repeated"), "digest", "left")
    again = F.col("first") != F.col("page_id")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(END))
    block = F.when(again, http).otherwise(F.concat(http, F.col("html")))
    fields = {
        "WARC-Type": F.when(again, "revisit").otherwise("response"),
        "WARC-Record-ID": F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        "WARC-Date": F.lit("1970-01-01T00:00:00Z"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Profile": F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Refers-To": F.when(again, F.concat(F.lit("<urn:page:"), F.col("first"), F.lit(">"))),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields.items()]
    rows.select(F.concat(F.lit(MAGIC), *lines, F.lit("\r\n"), block)).write.option("lineSep", END).text(path)


def same_splits(spark: SparkSession) -> None:
    """Have later scans cut the same files alike, though executors come and go, unless the session already does."""
    name = "spark.sql.files.minPartitionNum"
    if not (spark.conf.get(name, None) or "").isdigit():
        spark.conf.set(name, spark.sparkContext.defaultParallelism)


def chunks(spark: SparkSession, path: str) -> DataFrame:
    """The text after each magic, in file order within a split: ``file``, ``split``, ``size``, ``ahead`` and ``chunk``.

    ``ahead`` is the way from the magic to the record after it, by the
    header's length field; null where no such header follows.
    """
    lines = spark.read.option("lineSep", MAGIC).text(path)
    head = F.instr("chunk", END)
    length = F.regexp_extract(F.left("chunk", head + 1), r"(?i)(?:^|\r\n)Content-Length: *(\d{1,18})\r\n", 1).try_cast("long")
    ahead = F.when(head > 0, len(MAGIC) + F.octet_length(F.left("chunk", head - 1)) + length + 2 * len(END))
    # Every row carries its file, so a number stands for the path.
    found = lines.select(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("chunk"))
    return found.select("file", "split", (F.octet_length("chunk").cast("long") + len(MAGIC)).alias("size"), ahead.alias("ahead"), "chunk")


LINKS = pa.schema([(name, pa.int64()) for name in ("file", "split", "at", "size", "next")])


def split_links(place: tuple[int, int], sizes: list[int], aheads: list[int | None]) -> pa.RecordBatch:
    """Each candidate of a split with the first record beyond the split that its chain leads to.

    Offsets count from the end of the split's first magic, so that magic is
    at ``-len(MAGIC)``.  A chain that meets no candidate leads nowhere.
    """
    starts = [-len(MAGIC), *(total - len(MAGIC) for total in accumulate(sizes))]
    end = starts.pop()
    beyond: dict[int, int | None] = {}
    for at, ahead in zip(reversed(starts), reversed(aheads), strict=True):
        after = None if ahead is None else at + ahead
        beyond[at] = after if after is None or after >= end else beyond.get(after)
    columns = [[place[0]] * len(sizes), [place[1]] * len(sizes), starts, sizes, [beyond[at] for at in starts]]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=LINKS)


def link_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``split_links`` of every split, from its chunks' ``file``, ``split``, ``size`` and ``ahead``."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for place, group in groupby(rows, itemgetter(0, 1)):
        _, _, sizes, aheads = zip(*group, strict=True)
        yield split_links(place, list(sizes), list(aheads))


def reachable(links: DataFrame) -> DataFrame:
    """``file`` and ``offset`` of the records that a chain from the file's start reaches.

    ``links`` has ``file``, ``offset`` and ``next``.  In each round the
    records reached mark those that their pointers lead to, and all pointers
    double their reach.
    """
    state = stored(links.withColumn("reached", F.col("offset") == 0), "chain")
    while not state.where("reached AND next IS NOT NULL").isEmpty():
        ahead = state.select("file", F.col("offset").alias("next"), F.col("next").alias("beyond"))
        marks = state.where("reached AND next IS NOT NULL").select("file", F.col("next").alias("offset"), F.lit(True).alias("mark")).distinct()
        moved = state.join(ahead, ["file", "next"], "left").join(marks, ["file", "offset"], "left")
        state = stored(moved.select("file", "offset", F.col("beyond").alias("next"), (F.col("reached") | F.coalesce("mark", F.lit(False))).alias("reached")), "chain")
    return state.where("reached").select("file", "offset")


def entrances(found: DataFrame) -> DataFrame:
    """For each split, the first record that starts in it and what its neighbours hold of a record.

    One row per split: ``file``, ``split``, ``n`` (its bytes), ``before``
    (those of earlier splits), ``entry`` (null: no record starts in it),
    ``goes_on`` (its last record continues in the next split) and ``holder``
    (the split where the record that it begins amid starts).
    """
    links = stored(found.select("file", "split", "size", "ahead").mapInArrow(link_splits, "file long, split long, at long, size long, next long"), "links")
    order = Window.partitionBy("file").orderBy("split")
    splits = links.groupBy("file", "split").agg(F.sum("size").alias("n"))
    splits = stored(splits.withColumn("before", F.sum("n").over(order) - F.col("n")), "splits")
    placed = links.join(splits, ["file", "split"]).select("file", "split", "at", (F.col("before") + F.col("at")).alias("offset"), (F.col("before") + F.col("next")).alias("next"))
    # Chains enter a split only where one from another split leads.
    doors = placed.join(placed.select("file", F.col("next").alias("offset")).distinct(), ["file", "offset"], "left_semi")
    doors = stored(doors.union(placed.where("offset = 0").select(doors.columns)).distinct(), "doors")
    entries = doors.join(reachable(doors.select("file", "offset", "next")), ["file", "offset"]).select("file", "split", F.col("at").alias("entry"))
    amid = F.col("entry").isNull() | (F.col("entry") != -len(MAGIC))
    holder = F.last(F.when(F.col("entry").isNotNull(), F.col("split")), True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    known = splits.join(entries, ["file", "split"], "left")
    return stored(known.select("*", F.lead(amid, 1, False).over(order).alias("goes_on"), F.when(amid, holder).alias("holder")), "entrances")


RECORDS = pa.schema([("file", pa.int64()), ("holder", pa.int64()), ("offset", pa.int64()), ("part", pa.bool_()), ("text", pa.large_binary())])


def follow_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each split, and the parts of those that other splits share."""
    place, rows, pieces = None, [], []

    def finish(part: bool) -> None:
        if pieces:
            rows.append((place[0], place[1], start, part, MAGIC.encode().join(pieces)))
            pieces.clear()

    goes_on = False
    for batch in batches:
        for file, split, size, ahead, n, before, entry, amid_next, holder, chunk in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (file, split) != place:
                finish(goes_on)
                place, at, due, goes_on = (file, split), -len(MAGIC), entry, amid_next
            if n is None or at + size > n - len(MAGIC):
                raise RuntimeError("the archive was cut into other splits than before; read it again")
            if at == due:
                finish(False)
                start, due = before + at, None if ahead is None else at + ahead
                pieces.append(chunk)
            elif pieces:
                pieces.append(chunk)
            elif holder is not None:
                rows.append((file, holder, before + at, True, chunk))
            at += size
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), RECORDS.types, strict=True)], schema=RECORDS)
            rows.clear()
    finish(goes_on)
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), RECORDS.types, strict=True)], schema=RECORDS)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record: ``file`` (a number for each file), ``offset``, ``header`` (its field lines) and ``block``.

    Payloads stay in the task that reads them; only a record with the magic
    in its payload, across the border of two splits, is put together by a
    shuffle.  A record whose length leads nowhere takes the rest of its file.
    """
    same_splits(spark)
    found = chunks(spark, path)
    splits = entrances(found)

    def records(of: DataFrame, how: str) -> DataFrame:
        # One row per split, so small enough to send to every task whatever the archive's size.
        rows = found.join(F.broadcast(of), ["file", "split"], how)
        rows = rows.select("file", "split", "size", "ahead", "n", "before", "entry", "goes_on", "holder", F.col("chunk").cast("binary"))
        return rows.mapInArrow(follow_records, "file long, holder long, offset long, part boolean, text binary").withColumn("text", F.col("text").cast("string"))

    whole = records(splits, "left").where("NOT part").select("file", "offset", "text")
    parts = records(splits.where("goes_on OR holder IS NOT NULL"), "inner").where("part").groupBy("file", "holder")
    parts = parts.agg(F.array_sort(F.collect_list(F.struct("offset", "text"))).alias("parts"))
    joined = parts.select("file", F.col("parts")[0]["offset"].alias("offset"), F.array_join("parts.text", MAGIC).alias("text"))
    head = F.instr("text", END)
    block = F.substr("text", head + len(END))
    return whole.union(joined).select("file", "offset", F.left("text", head - 1).alias("header"), F.left(block, F.length(block) - len(END)).alias("block"))


def field(name: str, header: str = "header") -> Column:
    """A named header field's value; null when the record has none."""
    found = F.regexp_extract(F.concat(F.lit("\r\n"), F.col(header), F.lit("\r\n")), rf"(?i)\r\n{name}: *([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The archived pages: ids, payload size and digest, record type, page referred to and payload.

    Sizes and digests of responses come from the payload itself, those of
    revisits from what their record says of the payload they refer to.
    """
    records = read_archive(spark, path)
    head = F.instr("block", END)
    payload = F.when(field("WARC-Type") == "response", F.substr("block", head + len(END)))
    records = records.withColumns({"payload": payload, "http": F.left("block", head + 1)})
    page = lambda name: F.regexp_extract(field(name), r"page:(-?\d+)>", 1).try_cast("long")
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        F.coalesce(F.octet_length("payload").cast("long"), field("Content-Length", "http").cast("long")).alias("payload_bytes"),
        F.coalesce(base32_sha1(F.col("payload")), F.substring(field("WARC-Payload-Digest"), 6, 32)).alias("payload_digest"),
        field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        "payload",
    )
