"""The prefix trie of conversations: which openings are shared, and what sharing saves.

Nodes are found from the deepest turn up. At each depth the nodes that survive from below
lose their last turn and are grouped with the conversations that end there; every group is
a node, and its totals come from the groups it was made of. Turns whose texts are long
ago reduced to digests are all that travels.

Where no two openings meet for many turns, as in the tail of a long conversation, nothing
is regrouped: the stretch between two meeting points is one row, unfolded at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.texts import merged, stored

_NOTHING = hashlib.sha256(b"").hexdigest()


def _openings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation the digest of its first 0, 1, 2 ... turns, and their bytes."""
    for batch in batches:
        all_keys, all_bytes = [], []
        for turns in batch.column("turns").to_pylist():
            running, total, keys, upto = hashlib.md5(), 0, [b""], [0]
            for turn in turns:
                running.update(turn["digest"])
                total += turn["size"]
                keys.append(running.digest())
                upto.append(total)
            all_keys.append(keys)
            all_bytes.append(upto)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(all_keys, pa.list_(pa.binary())), pa.array(all_bytes, pa.list_(pa.int64()))],
            names=["conv_id", "keys", "upto"],
        )


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each group's identifiers, from rows sorted by group and identifier. A
    group is read as a stream, so its size doesn't matter."""
    names = ["last", "ends_sha256"]
    current, digest = None, None
    for batch in batches:
        keys, out = batch.column("last").to_pylist(), []
        ids = [str(i).encode() for i in batch.column("conv_id").to_pylist()]
        start = 0
        while start < len(keys):
            end = start + 1
            while end < len(keys) and keys[end] == keys[start]:
                end += 1
            part = b",".join(ids[start:end])
            if keys[start] == current:
                digest.update(b"," + part)
            else:
                if digest is not None:
                    out.append((current, digest.hexdigest()))
                current, digest = keys[start], hashlib.sha256(part)
            start = end
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in out], pa.binary()), pa.array([d for _, d in out], pa.string())], names=names
        )
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], names=names)


def _distinct_conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per different conversation: its openings, how many have it, the smallest
    conv_id and the digest of all."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    known = turns.where("conv_id is not null")
    lists = known.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(
            F.col("turn"), F.unhex(F.md5(F.concat(F.md5(role), text))).alias("digest"),
            F.octet_length(text).cast("long").alias("size"),
        ).alias("row"),
    )
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        lists = lists.unionByName(named, allowMissingColumns=True)
    lists = lists.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("turns"))
    openings = stored(
        lists.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"], t["size"])).alias("turns"))
        .mapInArrow(_openings, "conv_id long, keys array<binary>, upto array<long>")
        .withColumn("last", F.element_at("keys", -1)),
        "conversation-openings",
    )
    groups = openings.groupBy("last").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.first("keys").alias("keys"), F.first("upto").alias("upto"),
    )
    digests = (
        openings.select("last", "conv_id").repartition("last").sortWithinPartitions("last", "conv_id")
        .mapInArrow(lambda batches: merged(_id_digests(batches)), "last binary, ends_sha256 string")
    )
    depth, n_convs = F.size("keys") - 1, F.col("n_convs")
    return stored(
        groups.join(digests, "last").select(
            depth.alias("depth"), "conv_id", "n_convs", "keys", "upto", "ends_sha256", F.lit(0).cast("long").alias("n_children"),
            F.lit(1).cast("long").alias("n_leaves"), ((n_convs - 1) * _bytes(depth - 1, depth)).alias("saved"),
        ),
        "distinct-conversations",
    )


def _bytes(start: Column, end: Column) -> Column:
    """Bytes of the turns after the first ``start`` up to the first ``end``."""
    return F.get("upto", end) - F.coalesce(F.get("upto", start), F.lit(0))


def _meeting_depths(ended: DataFrame) -> list[int]:
    """The depths, deepest first, at which some node has several children, or a child and a
    conversation that ends there. The driver gets one row per depth, so no more than the
    longest conversation has turns."""
    at_end = (F.col("at") == F.col("depth")).cast("int")
    nodes = ended.select("depth", F.posexplode("keys").alias("at", "key")).groupBy("at", "key").agg(F.max(at_end).alias("ends"))
    counts = {r.at: r for r in nodes.groupBy("at").agg(F.count(F.lit(1)).alias("nodes"), F.sum("ends").alias("ends")).collect()}
    return [
        d for d in sorted(counts, reverse=True)
        if counts[d].nodes < counts[d].ends + (counts[d + 1].nodes if d + 1 in counts else 0)
    ]


def _strip(nodes: DataFrame, ending: DataFrame, depth: int) -> DataFrame:
    """Cuts deeper ``nodes`` down to their first ``depth`` turns and groups them with the
    conversations ``ending`` there: the nodes at that depth."""
    none, at = F.lit(0).cast("long"), F.lit(depth)
    cut = [F.slice(c, 1, depth + 1).alias(c) for c in ("keys", "upto")]
    saved = F.col("saved") + (F.col("n_convs") - 1) * _bytes(at, F.col("depth") - 1)
    survivors = nodes.select(
        "conv_id", "n_convs", *cut, F.lit(None).cast("string").alias("ends_sha256"), F.lit(1).cast("long").alias("n_children"),
        "n_leaves", saved.alias("saved"),
    )
    ended = ending.select(
        "conv_id", "n_convs", "keys", "upto", "ends_sha256", "n_children", none.alias("n_leaves"), none.alias("saved")
    )
    grouped = survivors.unionByName(ended).groupBy(F.get("keys", at).alias("key")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.first("keys").alias("keys"),
        F.first("upto").alias("upto"), F.max("ends_sha256").alias("ends_sha256"), F.sum("n_children").alias("n_children"),
        F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved").alias("saved"),
    )
    return grouped.select(
        at.alias("depth"), "conv_id", "n_convs", "keys", "upto", "ends_sha256", "n_children", "n_leaves",
        (F.col("saved") + (F.col("n_convs") - 1) * _bytes(at - 1, at)).alias("saved"),
    )


def _unfold(stretches: DataFrame, meetings: DataFrame) -> DataFrame:
    """Every node of each stretch, from just below the meeting point ``up`` to ``depth``."""
    parents = meetings.select(
        F.col("depth").alias("up"), F.element_at("keys", -1).alias("up_key"), F.col("conv_id").alias("up_conv_id")
    )
    at, deepest = F.col("at"), F.col("at") == F.col("depth")
    return (
        stretches.withColumn("up_key", F.get("keys", F.col("up"))).join(parents, ["up", "up_key"], "left")
        .withColumn("at", F.explode(F.sequence(F.col("up") + 1, F.col("depth"))))
        .select(
            "conv_id", at.cast("long").alias("depth"),
            F.when(at == F.col("up") + 1, F.col("up_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
            "n_convs", F.when(deepest, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
            (F.col("saved") + (F.col("n_convs") - 1) * F.when(deepest, 0).otherwise(_bytes(at - 1, F.col("depth") - 1)))
            .alias("saved_tokens"),
            F.coalesce(F.when(deepest, F.col("ends_sha256")), F.lit(_NOTHING)).alias("ends_sha256"),
        )
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: every different sequence of the first ``depth`` turns (role and
    text) of any conversation, and the textless root.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may list
    further ``conv_id``, so that those without turns count at the root. Turns are taken by
    ``turn``, null first; turns that share a number are put in a fixed order of their
    content. Null roles and texts are empty.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that start with the
    node's turns; with ``depth`` it names the node. ``parent_conv_id`` is its parent's
    (null at the root), ``n_children`` counts the next turns, ``n_leaves`` the childless
    nodes below, itself included. ``saved_tokens`` is what a cache of shared openings
    saves in this subtree, in bytes of text: each node's last text, once for every
    conversation but the first. ``ends_sha256`` digests the conv_ids that end here,
    ascending, joined by commas. Without conversations there are no rows.

    A conversation's digests (24 bytes a turn) travel in one row. The identifiers of
    equal conversations are read by one task, as their digest asks for, but never held.
    """
    ended = _distinct_conversations(turns, conversations)
    stretches, meetings = [], []
    for depth in [*(d for d in _meeting_depths(ended) if d), 0]:
        nodes = ended.where(F.col("depth") > depth)
        if meetings:  # the survivors, and what ended between the last meeting point and this one
            nodes = meetings[-1].unionByName(nodes.where(F.col("depth") < top))
        stretches.append(nodes.withColumn("up", F.lit(depth)))
        meetings.append(stored(_strip(nodes, ended.where(F.col("depth") == depth), depth), "conversation-nodes"))
        top = depth
    stretches.append(meetings[-1].withColumn("up", F.lit(-1)))
    return _unfold(reduce(DataFrame.unionByName, stretches), reduce(DataFrame.unionByName, meetings))
