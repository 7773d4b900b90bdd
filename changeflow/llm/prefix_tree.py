"""The tree of beginnings that conversations share, and what a prefix cache would save.

Each distinct sequence of first turns is a node, from the root without turns down.
A node's id is a digest of its parent's id and its last turn, so equal beginnings meet
in one node without their texts being compared or moved.

Sums over subtrees go by depth bands of fixed height. A node adds its values to its
ancestors within its own band only, at most ``BAND - 1`` rows. The tops of the bands
form a tree of their own, which is as many times lower as a band is high; its sums are
found in the same way, and each complete top then adds its sum to its ancestors in the
band above. Neither the rows per node nor the number of rounds grows with the depth
of the tree, but for one more round each time the depth grows by a factor of ``BAND``.

Turns are taken by number, null first, then by role and text. Null roles and texts are
empty. Repeated rows are turns of their own. Rows without a conversation id are left
out. Columns beside these four are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.tables import read, saved

BAND = 16
IDS_PER_PIECE = 4096
GROUP = 100
SHARED_TURNS = 6

ROOT = hashlib.md5(b"").digest()
_STEP = "conv_id long, depth int, node binary, parent binary, chars long, above array<array<binary>>, is_end boolean"


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns by place: ``conv_id``, ``place`` from 0, a ``digest`` of role and text, the text's ``chars``."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    rows = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    return rows.select(
        "conv_id",
        (place - 1).alias("place"),
        F.unhex(F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"))).alias("digest"),
        F.char_length("text").cast("long").alias("chars"),
    )


def with_shared_beginnings(turns: DataFrame) -> DataFrame:
    """Conversations rebuilt on the beginning of the first one of their hundred.

    Conversation ``c`` takes the first ``crc32(c) % 6`` turns of conversation
    ``c - c % 100`` (all if it has fewer) and goes on with its own turns after as many.
    """
    shared = F.crc32(F.col("conv_id").cast("string")) % SHARED_TURNS
    first = F.col("conv_id") - F.col("conv_id") % GROUP
    own = turns.filter(F.col("place") >= shared)
    beginnings = (
        turns.filter((F.col("conv_id") % GROUP == 0) & (F.col("place") < SHARED_TURNS))
        .groupBy("conv_id")
        .agg(F.collect_list(F.struct("place", "digest", "chars")).alias("turns"))
        .withColumnRenamed("conv_id", "first")
    )
    taken = (
        turns.groupBy("conv_id")
        .agg(first.alias("first"), shared.alias("shared"))
        .join(beginnings, "first")
        .select("conv_id", F.explode(F.filter("turns", lambda turn: turn["place"] < F.col("shared"))).alias("turn"))
        .select("conv_id", "turn.*")
    )
    return own.unionByName(taken)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation and beginning of it, from rows sorted by conversation and place.

    Only the way up from the current turn is kept: per level of bands the
    ancestors down from the last top of that level's own bands.
    """
    names = ["conv_id", "depth", "node", "parent", "chars", "above", "is_end"]
    current, last, levels = None, None, []
    for batch in batches:
        rows = []
        for conv_id, place, digest, chars in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if conv_id != current:
                if last is not None:
                    rows.append((*last, True))
                current, levels = conv_id, [[ROOT]]
                last = (conv_id, 0, ROOT, None, 0, [])
            if place < 0:
                continue
            rows.append((*last, False))
            depth, parent = last[1] + 1, last[2]
            node = hashlib.md5(parent + digest).digest()
            above, level, step = [], 0, depth
            while True:
                if level == len(levels):
                    levels.append([ROOT])
                above.append(levels[level])
                if step % BAND:
                    levels[level] = [*levels[level], node]
                    break
                levels[level] = [node]
                level, step = level + 1, step // BAND
            last = (conv_id, depth, node, parent, chars, above)
        yield _table(rows, names)
    if last is not None:
        yield _table([(*last, True)], names)


def _table(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.list_(pa.list_(pa.binary())), pa.bool_()]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)


def beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation's path from the root, one row per node; ``conversations`` lists the ids, turnless ones too.

    One task walks along a conversation, whose texts it doesn't hold.
    """
    roots = conversations.select("conv_id", F.lit(-1).alias("place"), F.lit(None).cast("binary").alias("digest"), F.lit(0).cast("long").alias("chars"))
    rows = turns.select("conv_id", "place", "digest", "chars").unionByName(roots)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_steps, _STEP)


def subtree_sums(nodes: DataFrame, values: list[str], level: int = 0) -> DataFrame:
    """``node`` and the sums of ``values`` over each node's subtree, itself included.

    ``nodes`` has ``node``, ``above`` (per level of bands the ancestors, from the top of
    the band above down) and the values. On level 0 it holds every node, on a higher
    one the tops of the bands below.
    """
    way = F.get("above", F.lit(level))
    is_top = F.size("above") != level + 1  # the root's is empty
    sums = [F.sum(name).alias(name) for name in values]
    below = nodes.select("node", "above", *values, is_top.alias("is_top"), way.alias("way"))
    if not nodes.filter(F.size("above") > level + 1).isEmpty():
        # a top gets its band's nodes at once; the tops are summed up as a tree of their own
        banded = below.withColumn("node", F.when(F.col("is_top"), F.col("node")).otherwise(F.get("way", F.lit(0))))
        tops = saved(banded.groupBy("node").agg(*sums), "band-tops")
        tops = tops.join(nodes.filter(is_top).select("node", "above"), "node")
        complete = saved(subtree_sums(tops, values, level + 1), "band-sums")
        below = below.filter("not is_top").unionByName(complete.join(below.filter("is_top").drop(*values), "node"))
        # what lies above a top is a node of the band above, or that band's own top, which is complete
        upwards = F.slice("way", F.lit(2), F.lit(BAND))
        spread = below.filter("size(above) > 0").select(F.explode(upwards).alias("node"), *values)
        inner = below.filter("not is_top").select("node", *values).unionByName(spread).groupBy("node").agg(*sums)
        return inner.unionByName(complete)
    # a single band: every node reaches the root
    spread = below.select(F.explode(F.concat(F.coalesce("way", F.array().cast("array<binary>")), F.array("node"))).alias("node"), *values)
    return spread.groupBy("node").agg(*sums)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's pieces, joined by commas, from rows sorted by node and piece."""
    current, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if node == current:
                digest.update(b"," + ids.encode())
                continue
            if current is not None:
                done.append((current, digest.hexdigest()))
            current, digest = node, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([row[0] for row in done], pa.binary()), pa.array([row[1] for row in done], pa.string())], ["node", "ends_sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """Per ``node`` the SHA-256 of the sorted ids of the conversations that end there.

    The ids are joined in pieces of ``IDS_PER_PIECE`` consecutive numbers, so a node where
    very many end is sorted in parallel and hashed piece by piece.
    """
    piece = F.floor(F.col("conv_id") / IDS_PER_PIECE)
    joined = ends.groupBy("node", piece.alias("piece")).agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    return joined.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(_digests, "node binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The tree's nodes, each named by the smallest conversation through it and its depth.

    Columns: ``conv_id``, ``depth``, ``parent_conv_id``, ``n_convs`` (conversations that begin so),
    ``n_children``, ``n_leaves`` and ``saved_tokens`` (over the subtree: characters of each
    node's last text that all but one of its conversations could reuse), ``ends_sha256``.
    """
    steps = saved(beginnings(turns, conversations), "beginnings")
    nodes = saved(
        steps.groupBy("node", "parent", "depth", "chars", "above").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")),
        "prefix-nodes",
    )
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    known = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    known = saved(known, "prefix-children")
    own = known.select(
        "node", "above", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")
    )
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        known.join(subtree_sums(own, ["n_leaves", "saved_tokens"]), "node")
        .join(end_digests(steps.filter("is_end")), "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def shared_beginnings(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix tree of all conversations, rebuilt so that those of a hundred share beginnings."""
    turns = saved(ordered_turns(read(spark, folder, "conversations")), "ordered-turns")
    return prefix_tree(with_shared_beginnings(turns), turns.select("conv_id").distinct())
