"""Prefix trie of conversations: which openings are shared, and what sharing them would save.

Each distinct sequence of first turns is a node.  The trie is walked as an
Euler tour: every node has an arc that enters it and one that leaves it, and
each arc knows the arcs before and after it.  The tour is ranked by
contraction: in every round, arcs whose random number is lower than both
neighbours' leave the list and add their weight to the arc before them, until
the list fits one task; then they come back in reverse order.  What lies in a
node's subtree is the difference between the running totals at its two arcs.

The work of all rounds adds up to a few passes over the arcs, and no step
gathers one conversation, one node's members or one node's children in a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telcolake.operators.numbering import number_within
from telcolake.session import reliable_checkpoint

#: Turn numbers per slice of a conversation, and slices of one node's children.
TURNS, SLICES = 1024, 1024
#: Arcs that one task ranks at the end.
SHORT_TOUR = 50_000
#: Width of the id ranges in which the ids of equal conversations are joined.
ID_RANGE = 256
KEY = ["depth", "x", "y"]
FIRST = -(2**63)


def _slice(number: Column) -> Column:
    return F.coalesce((number / TURNS).cast("long"), F.lit(FIRST))


def opening_keys(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, a 128-bit name ``x``, ``y`` of the first ``depth`` turns, and that of one turn less.

    A name is the exclusive or of one hash per turn and place, so slices of a
    long conversation are named apart and put together.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    narrow = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), text, role).alias("b"),
        F.length(text).cast("long").alias("chars"),
    )
    placed = number_within(narrow, ["conv_id"], _slice(F.col("turn")), [F.asc_nulls_first("turn"), F.asc("a"), F.asc("b")], "depth")
    own = placed.select("conv_id", "depth", "chars", F.xxhash64("depth", "a").alias("a"), F.xxhash64("depth", "b").alias("b"),
                        _slice(F.col("depth")).alias("slice"))
    sums = own.groupBy("conv_id", "slice").agg(F.bit_xor("a").alias("all_a"), F.bit_xor("b").alias("all_b"))
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("conv_id", "slice", *(F.coalesce(F.bit_xor(f"all_{c}").over(earlier), F.lit(0)).alias(f"from_{c}") for c in "ab"))
    so_far = Window.partitionBy("conv_id", "slice").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    run = own.select("*", F.bit_xor("a").over(so_far).alias("run_a"), F.bit_xor("b").over(so_far).alias("run_b"))
    x, y = F.col("run_a").bitwiseXOR(F.col("from_a")), F.col("run_b").bitwiseXOR(F.col("from_b"))
    return run.join(before, ["conv_id", "slice"]).select(
        "conv_id", "depth", x.alias("x"), y.alias("y"), x.bitwiseXOR(F.col("a")).alias("up_x"), y.bitwiseXOR(F.col("b")).alias("up_y"), "chars"
    )


def _family(nodes: DataFrame) -> DataFrame:
    """Every node with its parent, the children beside it, and its own first and last child.

    Children are dealt into slices by a hash of their id.  Those of one slice
    are ordered in a task; the slices of a parent are linked by their ends.
    """
    up = ["up", "up_x", "up_y"]
    children = nodes.where("depth > 0").select("*", (F.col("depth") - 1).alias("up"), F.pmod(F.xxhash64("conv_id"), F.lit(SLICES)).alias("slice"))
    ends = children.groupBy(*up, "slice").agg(F.min("conv_id").alias("lo"), F.max("conv_id").alias("hi"), F.count("*").alias("n"))
    parents = nodes.select(F.col("depth").alias("up"), F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("conv_id").alias("parent"))
    in_order = Window.partitionBy(*up).orderBy("slice")
    linked = ends.join(parents, up).select(
        *up, "slice", "parent", F.lag("hi").over(in_order).alias("slice_before"), F.lead("lo").over(in_order).alias("slice_after"))
    beside = Window.partitionBy(*up, "slice").orderBy("conv_id")
    placed = children.select("*", F.lag("conv_id").over(beside).alias("left"), F.lead("conv_id").over(beside).alias("right")).join(linked, [*up, "slice"])
    placed = placed.select(*KEY, "conv_id", "n_convs", "chars", "parent", F.coalesce("left", "slice_before").alias("before"),
                           F.coalesce("right", "slice_after").alias("after"))
    root = nodes.where("depth = 0").select(*KEY, "conv_id", "n_convs", "chars", *(F.lit(None).cast("long").alias(c) for c in ("parent", "before", "after")))
    own = ends.groupBy(*up).agg(F.min_by("lo", "slice").alias("first"), F.max_by("hi", "slice").alias("last"), F.sum("n").alias("n_children"))
    return placed.union(root).join(own.toDF(*KEY, "first", "last", "n_children"), KEY, "left")


def _arcs(tree: DataFrame) -> DataFrame:
    """Two arcs a node, named by its node's id and twice its depth (plus 1 for the way out), with both neighbours."""
    enter, null = F.col("depth") * 2, F.lit(None).cast("long")

    def arc(side: int, before: tuple, after: tuple, leaves: Column, saved: Column) -> Column:
        named = zip(("at_id", "at_side", "back_id", "back_side", "on_id", "on_side", "arcs", "leaves", "saved"),
                    (F.col("conv_id"), enter + side, *before, *after, F.lit(1), leaves, saved))
        return F.struct(*(c.cast("long").alias(n) for n, c in named))

    def either(first: str, side: Column, other: str | Column, other_side: Column) -> tuple:
        held, other = F.col(first).isNotNull(), F.col(other) if isinstance(other, str) else other
        return F.coalesce(first, other), F.when(held, side).when(other.isNotNull(), other_side).otherwise(null)

    leaf, saved = F.col("first").isNull().cast("long"), (F.col("n_convs") - 1) * F.col("chars")
    own = F.col("conv_id")
    way_in = arc(0, either("before", enter + 1, "parent", enter - 2), either("first", enter + 2, own, enter + 1), leaf, saved)
    way_out = arc(1, either("last", enter + 3, own, enter), either("after", enter, "parent", enter - 1), F.lit(0), F.lit(0))
    return tree.select(F.explode(F.array(way_in, way_out)).alias("arc")).select("arc.*")


def _may_leave(turn: int) -> Column:
    """Whether an arc has a lower random number than both neighbours; the ends of the tour stay."""
    own, back, on = (F.xxhash64(F.lit(turn), f"{place}_id", f"{place}_side") for place in ("at", "back", "on"))
    return F.col("back_id").isNotNull() & F.col("on_id").isNotNull() & (own < back) & (own < on)


def _contract(arcs: DataFrame) -> DataFrame:
    """The arcs that stay, linked past those that leave, whose weight goes to the arc before them."""
    place, weight = ("at_id", "at_side", "back_id", "back_side", "on_id", "on_side"), ("arcs", "leaves", "saved")
    new = ("new_back_id", "new_back_side", "new_on_id", "new_on_side")

    def note(**said: str) -> Column:
        return F.struct(*((F.col(said[c]) if c in said else F.lit(0 if c in weight else None)).cast("long").alias(c) for c in (*place, *new, *weight)))

    own = note(**{c: c for c in (*place, *weight)})
    to_back = note(at_id="back_id", at_side="back_side", new_on_id="on_id", new_on_side="on_side", **{w: w for w in weight})
    to_next = note(at_id="on_id", at_side="on_side", new_back_id="back_id", new_back_side="back_side")
    notes = arcs.select(F.explode(F.when(F.col("leaves_now"), F.array(to_back, to_next)).otherwise(F.array(own))).alias("n")).select("n.*")
    return notes.groupBy("at_id", "at_side").agg(
        *(F.coalesce(F.max(f"new_{c}"), F.max(c)).alias(c) for c in place[2:]), *(F.sum(w).alias(w) for w in weight))


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Running totals before each arc of a whole, short tour."""
    held = list(batches)
    if not held:
        return
    rows = pa.Table.from_batches(held)
    on = {(r["at_id"], r["at_side"]): r for r in rows.to_pylist()}
    at = next((k for k, r in on.items() if r["back_id"] is None), None)
    made, total = [], (0, 0, 0)
    while at in on:
        r = on[at]
        made.append((*at, *total))
        total = total[0] + r["arcs"], total[1] + r["leaves"], total[2] + r["saved"]
        at = r["on_id"], r["on_side"]
    names = ["on_id", "on_side", "arcs_to", "leaves_to", "saved_to"]
    yield from pa.table([pa.array(c, pa.int64()) for c in zip(*made)], names=names).to_batches()


def rank_tour(arcs: DataFrame) -> DataFrame:
    """``on_id``, ``on_side`` of each arc and the number of arcs, leaves and savings before it on the tour."""
    rounds = []
    while True:
        arcs = reliable_checkpoint(arcs.withColumn("leaves_now", _may_leave(len(rounds))))
        if arcs.count() <= SHORT_TOUR:
            break
        rounds.append(arcs)
        arcs = _contract(arcs)
    ranked = arcs.repartition(1).mapInArrow(_walk, "on_id long, on_side long, arcs_to long, leaves_to long, saved_to long")
    for arcs in reversed(rounds):
        ranked = reliable_checkpoint(ranked)
        back = arcs.where("leaves_now").join(ranked, ["on_id", "on_side"])
        ranked = ranked.union(back.select("at_id", "at_side", *(F.col(f"{w}_to") - F.col(w) for w in ("arcs", "leaves", "saved"))))
    return ranked


def _joined_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    Ids are joined by ranges, and the ranges of a node are hashed one after the other, so no row holds them all.
    """
    ranges = ends.groupBy(*KEY, (F.col("conv_id") / ID_RANGE).cast("long").alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            made = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*KEY, "ids"))):
                if key == now:
                    digest.update(b"," + ids.encode())
                    continue
                if now:
                    made.append((*now, digest.hexdigest()))
                now, digest = key, hashlib.sha256(ids.encode())
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], names=[*KEY, "ends_sha256"])
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*now, digest.hexdigest())], names=[*KEY, "ends_sha256"])

    dealt = ranges.repartition(*KEY).sortWithinPartitions(*KEY, "part")
    return dealt.mapInArrow(run, "depth long, x long, y long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may name more ids (``conv_id``), so that those without turns count too.
    Columns: ``conv_id`` (the smallest that starts with the sequence) and
    ``depth`` name a node, ``parent_conv_id`` (null at the root) and
    ``depth - 1`` its parent; ``n_convs`` conversations start with it;
    ``n_children``; ``n_leaves`` and ``saved_tokens`` (code points stored once
    instead of for every conversation) over its subtree; ``ends_sha256`` of the
    ids that end there; ``enter_at`` and ``leave_at``, its places on the tour.

    Turns are ordered by ``turn``, null first, and those of one number by a
    hash of their content.  A null role or text counts as empty, rows without
    id are left out, repeated rows count as turns, other columns are ignored,
    and texts of any length are hashed whole.  Without conversations there are
    no nodes.
    """
    keys = reliable_checkpoint(opening_keys(turns))
    none = [F.lit(0).cast("long").alias(c) for c in KEY]
    starts = keys.select("conv_id", *KEY)
    if conversations is not None:
        starts = starts.union(conversations.where("conv_id is not null").select("conv_id", *none))
    ends = starts.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("end")).select("conv_id", "end.*")
    nothing = [F.lit(None).cast("long")] * 2
    members = keys.union(ends.select("conv_id", *none, *nothing, F.lit(0)))
    nodes = reliable_checkpoint(members.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("chars").alias("chars"),
        F.first("up_x").alias("up_x"), F.first("up_y").alias("up_y")))
    tree = reliable_checkpoint(_family(nodes))
    arcs = rank_tour(_arcs(tree))
    way_in = F.col("on_side") % 2 == 0
    totals = arcs.groupBy(F.col("on_id").alias("conv_id"), F.floor(F.col("on_side") / 2).alias("depth")).agg(*(
        F.max(F.when(side, F.col(f"{w}_to"))).alias(f"{w}_{name}")
        for w in ("arcs", "leaves", "saved") for side, name in ((way_in, "in"), (~way_in, "out"))))
    return tree.join(totals, ["conv_id", "depth"]).join(_joined_ids(ends), KEY, "left").select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        (F.col("leaves_out") - F.col("leaves_in")).alias("n_leaves"), (F.col("saved_out") - F.col("saved_in")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"), F.col("arcs_in").alias("enter_at"), F.col("arcs_out").alias("leave_at"),
    )
