"""The trie of conversation prefixes: which conversations begin alike, and what sharing that saves.

A node stands for a distinct sequence of first turns.  The trie is a burst
trie: conversations lie in containers below its head, and a container that is
too large bursts by the next turn, so that its first node joins the head.

1. Each turn becomes a 128-bit id and each prefix the combination of the ids
   of its turns and their positions.  Texts stay behind.
2. A prefix that ``CONTAINER`` turns or more follow is a node of the head; the
   turns below are counted for all prefixes at once, before they are shuffled.
   Each other turn belongs to the container of its conversation's first prefix
   that isn't in the head.
3. Shards hold several containers.  Each sorts its conversations and sweeps
   over them, opening and closing nodes.
4. What a container reports about its top node is added up towards the root,
   in steps that double in length.

However many conversations are equal, the head has one node for each of their
prefixes and no task holds them together; only the ids of those that end at one
node pass through one task, in order and in pieces, because their digest asks
for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeriform.llm.common import stored
from aeriform.operators.join import join_checked

#: Turns in a container before it bursts; also about what a shard holds.
CONTAINER = 20_000

NODE = "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
ENDS_NOWHERE = sha256(b"").hexdigest()


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and number of first turns, from none to all.

    ``p`` and ``q`` name the prefix, ``up_p`` and ``up_q`` the one that is a
    turn shorter; ``chars`` is the length of the last text, ``below`` the
    number of rows of the conversation from here on.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    ids = turns.select("conv_id", "turn", F.lit(1).alias("real"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"), F.length(text).alias("chars"))
    nothing = F.lit(0).cast("long")
    starts = conversations.select("conv_id").distinct().select("conv_id", nothing.alias("turn"), F.lit(0).alias("real"), nothing.alias("a"), nothing.alias("b"), F.lit(0).alias("chars"))
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy("real", F.col("turn").asc_nulls_first(), "a", "b")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ids.unionByName(starts).withColumn("depth", F.row_number().over(ordered).cast("long") - 1)
    mark = lambda seed: F.when(F.col("real") == 1, F.xxhash64(F.lit(seed), "depth", "a", "b")).otherwise(nothing)
    named = placed.select("*", F.bit_xor(mark(0)).over(so_far).alias("p"), F.bit_xor(mark(1)).over(so_far).alias("q"), F.count(F.lit(1)).over(whole).alias("n"))
    up = [F.lag(c).over(ordered).alias(f"up_{c}") for c in "pq"]
    return named.select("conv_id", "depth", "p", "q", *up, F.col("chars").cast("long").alias("chars"), (F.col("n") - F.col("depth")).alias("below"))


def sweep(shard: pa.Table) -> pa.Table:
    """The nodes of a shard's containers.

    Conversations are sorted by their turns.  Going from one to the next, the
    nodes that both share stay open; a node that closes reports to the one
    above it.
    """
    pq = np.stack([shard["p"].to_numpy(), shard["q"].to_numpy()], axis=1)
    number = np.unique(pq, axis=0, return_inverse=True)[1].reshape(-1)
    conv, depth, chars, below = (shard[c].to_numpy() for c in ("conv_id", "depth", "chars", "below"))
    order = np.lexsort((depth, conv))
    cuts = np.flatnonzero(np.diff(conv[order])) + 1
    paths = sorted((tuple(number[rows].tolist()), int(conv[rows[0]]), rows) for rows in np.split(order, cuts) if len(rows))

    nodes: list[list] = []  # of each node: first row, the node above, smallest id, members, children, leaves, saved
    ends: list[list[int]] = []
    opened: list[int] = []

    def close() -> None:
        at = opened.pop()
        row, above, least, members, children, leaves, saved = nodes[at]
        nodes[at][5] = leaves = leaves or 1
        nodes[at][6] = saved = saved + (members - 1) * int(chars[row])
        if above >= 0:
            top = nodes[above]
            top[2], top[3], top[4], top[5], top[6] = min(top[2], least), top[3] + members, top[4] + 1, top[5] + leaves, top[6] + saved

    before: tuple = ()
    for path, who, rows in paths:
        shared = 0
        for x, y in zip(path, before):
            if x != y:
                break
            shared += 1
        while len(opened) > shared:
            close()
        for row in rows[shared:]:
            nodes.append([int(row), opened[-1] if opened else -1, who, 0, 0, 0, 0])
            ends.append([])
            opened.append(len(nodes) - 1)
        last = opened[-1]
        nodes[last][2], nodes[last][3] = min(nodes[last][2], who), nodes[last][3] + 1
        ends[last].append(who)
        before = path
    while opened:
        close()

    row, above, least, members, children, leaves, saved = (np.array(c, np.int64) for c in zip(*nodes))
    top = above < 0
    up = {c: pa.array(shard[c].to_numpy()[row], mask=~top) for c in ("up_p", "up_q")}
    digests = [sha256(",".join(map(str, e)).encode()).hexdigest() if e else ENDS_NOWHERE for e in ends]
    return pa.table(
        {"depth": depth[row], "conv_id": least, "parent_conv_id": pa.array(least[above], mask=top), "n_convs": members,
         "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": digests, **up}
    )


def listed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by node and conversation, as one comma-separated text for each node in a batch."""
    for batch in batches:
        p, q, conv = (batch[c].to_numpy() for c in ("p", "q", "conv_id"))
        if len(p):
            starts = np.concatenate([[0], np.flatnonzero((np.diff(p) != 0) | (np.diff(q) != 0)) + 1])
            texts = [",".join(map(str, part.tolist())) for part in np.split(conv, starts[1:])]
            yield pa.RecordBatch.from_pydict({"p": p[starts], "q": q[starts], "least": conv[starts], "ids": texts})


def digested_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts sorted by node and first id, as one digest for each node; holds one text at a time."""
    node, digest = None, None
    done = lambda: pa.RecordBatch.from_pydict({"p": [node[0]], "q": [node[1]], "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for p, q, ids in zip(batch["p"].to_pylist(), batch["q"].to_pylist(), batch["ids"]):
            if (p, q) != node:
                if node:
                    yield done()
                node, digest = (p, q), sha256()
            else:
                digest.update(b",")
            digest.update(ids.as_py().encode())
    if node:
        yield done()


def added_up(head: DataFrame) -> DataFrame:
    """``leaves`` and ``saved`` of the head's nodes, summed over everything below them.

    Each node knows the sums of its next 1, 2, 4, ... levels, and the node
    that many levels above.
    """
    levels = head.agg(F.max("depth")).first()[0] or 0
    state = head.select("p", "q", F.col("up_p").alias("to_p"), F.col("up_q").alias("to_q"), "leaves", "saved")
    for _ in range(int(levels).bit_length()):
        sent = state.where("to_p IS NOT NULL").groupBy(F.col("to_p").alias("p"), F.col("to_q").alias("q")).agg(F.sum("leaves").alias("more"), F.sum("saved").alias("more_saved"))
        onward = state.select(F.col("p").alias("to_p"), F.col("q").alias("to_q"), F.col("to_p").alias("next_p"), F.col("to_q").alias("next_q"))
        summed = state.join(sent, ["p", "q"], "left").join(onward, ["to_p", "to_q"], "left")
        add = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
        state = stored(summed.select("p", "q", F.col("next_p").alias("to_p"), F.col("next_q").alias("to_q"), add("leaves", "more"), add("saved", "more_saved")), "sums")
    return state.select("p", "q", "leaves", "saved")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns go by their number, null first, and equal numbers in a fixed order
    of their content; a null role or text is empty, and rows without a
    ``conv_id`` form one conversation that is left out.  ``conversations``
    may name more ids, for conversations without a turn.  No conversation, no
    node.

    A node has ``depth`` (0 for the root), ``conv_id`` (the smallest among the
    conversations that begin so), ``parent_conv_id`` (that of its parent, null
    for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes
    from it downwards), ``saved_tokens`` (over the same nodes, the characters
    of the last text for each conversation but one) and ``ends_sha256`` (of the
    ids, in ascending order with commas between, of the conversations that end
    there).
    """
    turns = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    named = turns.select("conv_id")
    if conversations is not None:
        named = named.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    rows = stored(prefixes(turns, named), "prefixes")

    sizes = rows.groupBy("p", "q", "depth").agg(F.sum("below").alias("turns"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"), F.max("up_p").alias("up_p"), F.max("up_q").alias("up_q"))
    head = stored(sizes.where((F.col("turns") >= CONTAINER) | (F.col("depth") == 0)), "head")
    marked = join_checked(rows, head.select(F.col("p").alias("head_p"), F.col("q").alias("head_q")), (F.col("p") == F.col("head_p")) & (F.col("q") == F.col("head_q")), "left")
    marked = stored(marked.withColumn("in_head", F.col("head_p").isNotNull()).drop("head_p", "head_q"), "marked")

    top = F.first(F.when(~F.col("in_head"), F.xxhash64("p", "q")), ignorenulls=True).over(Window.partitionBy("conv_id").orderBy("depth"))
    shards = max(1, rows.count() // CONTAINER)
    held = marked.withColumn("shard", F.pmod(top, F.lit(shards))).where("NOT in_head")
    swept = stored(held.groupBy("shard").applyInArrow(sweep, f"{NODE}, up_p long, up_q long"), "swept")

    reports = swept.where("up_p IS NOT NULL").groupBy("up_p", "up_q").agg(F.count(F.lit(1)).alias("n"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    inner = head.where("up_p IS NOT NULL").groupBy("up_p", "up_q").agg(F.count(F.lit(1)).alias("n"), F.lit(0).alias("leaves"), F.lit(0).alias("saved"))
    below = reports.union(inner).groupBy(F.col("up_p").alias("p"), F.col("up_q").alias("q")).agg(F.sum("n").alias("n_children"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    own_saved = (F.col("n_convs") - 1) * F.col("chars") + F.coalesce("saved", F.lit(0))
    counted = head.join(below, ["p", "q"], "left").select("p", "q", "up_p", "up_q", "depth", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), F.coalesce("leaves", F.lit(1)).alias("leaves"), own_saved.alias("saved"))
    counted = stored(counted, "head")

    ending = marked.where("in_head AND below = 1").select("p", "q", "conv_id").repartitionByRange("p", "q", "conv_id").sortWithinPartitions("p", "q", "conv_id")
    listed = ending.mapInArrow(listed_ids, "p long, q long, least long, ids string")
    digests = listed.repartition("p", "q").sortWithinPartitions("p", "q", "least").mapInArrow(digested_ids, "p long, q long, ends_sha256 string")

    parents = head.select(F.col("p").alias("at_p"), F.col("q").alias("at_q"), F.col("conv_id").alias("above"))
    meets = (F.col("up_p") == F.col("at_p")) & (F.col("up_q") == F.col("at_q"))
    names = [c.split()[0] for c in NODE.split(", ")]
    upper = counted.drop("leaves", "saved").join(added_up(counted), ["p", "q"]).join(digests, ["p", "q"], "left")
    upper = upper.join(parents, meets, "left").select("depth", "conv_id", F.col("above").alias("parent_conv_id"), "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(ENDS_NOWHERE)).alias("ends_sha256"))
    lower = join_checked(swept, parents, meets, "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return upper.select(names).union(lower.select(names))
