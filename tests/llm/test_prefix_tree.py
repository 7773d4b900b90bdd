"""The prefix tree of conversations against a version that compares all beginnings in plain Python."""

import hashlib
import random
import zlib
from collections import defaultdict

from changeflow.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node string"


def tree(conversations):
    """Rows of the tree of ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(ids) - 1) * (len(node[-1][1]) if node else 0)
    out = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(ids), len(node), parent, len(ids), len(children[node]), leaves[node], saved[node], digest))
    return sorted(out)


def found(frame):
    names = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    return sorted(tuple(row[name] for name in names) for row in frame.collect())


def rebuilt(rows):
    """Conversations from rows, each on the beginning of the first one of its hundred."""
    original = defaultdict(list)
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        original[conv_id].append((role or "", text or ""))
    out = {}
    for conv_id, turns in original.items():
        shared = zlib.crc32(str(conv_id).encode()) % 6
        out[conv_id] = original.get(conv_id - conv_id % 100, [])[:shared] + turns[shared:]
    return out


def test_shared_beginnings_equal_a_plain_version(spark, tmp_path):
    rng = random.Random(5)
    rows = []
    for conv_id in [*range(130), 205, 301, 9000, 12_345, 12_399]:
        # Made up: few distinct texts, so that conversations meet; some turns lack a number, a role or a text.
        for turn in range(rng.choice([1, 2, 3, 5, 9, 300 if conv_id in (7, 100) else 4])):
            rows.append((conv_id, rng.choice([turn, turn, turn, None]), rng.choice(["user", "assistant", None]), rng.choice(["hi", "é", "", None, "long text"])))
    rows += rows[:3]
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows] + [(None, 1, "user", "lost", 1, "x")], SCHEMA)
    frame.repartition(3).write.parquet(str(tmp_path / "conversations.parquet"))
    assert found(prefix_tree.shared_beginnings(spark, str(tmp_path))) == tree(rebuilt(rows))


def test_deep_and_common_conversations(spark):
    deep = [("user", str(i % 7)) for i in range(700)]
    conversations = {i: deep[: 1 + 47 * i] + [("assistant", "end")] * (i % 3) for i in range(15)}
    conversations |= {10_000 + 3 * i: deep[:2] for i in range(3000)}
    rows = [(c, t, role, text, 1, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = prefix_tree.ordered_turns(spark.createDataFrame(rows, SCHEMA))
    listed = spark.createDataFrame([(i,) for i in [*conversations, 99_999]], "conv_id long")
    assert found(prefix_tree.prefix_tree(turns, listed)) == tree(conversations | {99_999: []})


def test_no_conversations(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "conversations.parquet"))
    assert found(prefix_tree.shared_beginnings(spark, str(tmp_path))) == []
