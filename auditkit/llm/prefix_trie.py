"""The trie of conversations: which ones begin alike, for how long, and what sharing their beginnings saves.

A node is a sequence of first turns that some conversation has; its members are
all conversations that begin with it.  Conversations are cut into blocks of
:data:`BLOCK` turns and grouped by the digest of each successive block.  Where
all conversations that came as far go on with the same block, its turns are
nodes with the same members.  Only where they go on with different blocks are
the turns inside these compared one by one.

Conversations with the same block count as one row from there on, so a beginning
that very many share is no large group.  Nor is a conversation of very many
turns: its blocks are bounded, and so are the groups of blocks, and of groups,
by which the digest of everything before a block is found.

Totals over a subtree need no walk through the tree.  Each node belongs to its
smallest member, which so owns the lower part of its own path.  The nodes below
a node are those that its members own, less what its owner owns above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditkit.llm.storage import stored
from auditkit.operators.sampling import running_total, sequence, value_band

#: Turns of a block, and blocks (or groups of them) that are put together at a time.
BLOCK, GROUP = 4, 64
#: Digest of a conversation's beginning before its first turn.
ROOT = ""


class PrefixTrie(NamedTuple):
    """``nodes``: node, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved.  ``ends``: conv_id, node."""

    nodes: DataFrame
    ends: DataFrame


def numbered_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """conv_id, place (from 0), role, text: turns by their number, null first, then by role and text; null texts become empty."""
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    placed = sequence(rows, ["conv_id"], order, F.when(F.col("turn").isNotNull(), value_band(F.col("turn"))).otherwise(-(1 << 62)), "place")
    return placed.select("conv_id", (F.col("place") - 1).cast("long").alias("place"), "role", "text")


def _digest(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts), 256)


def _begun(before: Column, digests: Column, count: Column | int) -> Column:
    """The digest of a beginning with ``count`` more digests after it."""
    return F.when(F.lit(count) == 0, before).otherwise(_digest(before, F.array_join(F.slice(digests, 1, count), "")))


def _with_beginnings(parts: DataFrame, *payload: str) -> DataFrame:
    """``parts`` (conv_id, place, digest) with the digests of all that a conversation has before each and up to its end."""
    members = F.sort_array(F.collect_list(F.struct("place", "digest", *payload)))
    groups = parts.groupBy("conv_id", F.expr(f"place DIV {GROUP}").alias("group")).agg(members.alias("members"))
    digests = F.col("members.digest")
    own = F.sha2(F.array_join(digests, ""), 256)
    if parts.where(F.col("place") >= GROUP).isEmpty():
        groups = groups.withColumn("start", F.lit(ROOT)).withColumn("stop", _digest(F.lit(ROOT), own))
    else:
        upper = _with_beginnings(stored(groups.select("conv_id", F.col("group").alias("place"), own.alias("digest"))))
        groups = groups.join(upper.select("conv_id", F.col("place").alias("group"), F.col("before").alias("start"), F.col("after").alias("stop")), ["conv_id", "group"])
    start = F.col("start")
    each = F.transform("members", lambda m, i: F.struct(
        m["place"].alias("place"), m["digest"].alias("digest"), *(m[c].alias(c) for c in payload), _begun(start, digests, i).alias("before"),
        F.when(i == GROUP - 1, F.col("stop")).otherwise(_begun(start, digests, i + 1)).alias("after")))
    return groups.select("conv_id", F.inline(each))


def _turn_nodes(blocks: DataFrame, *values: str) -> DataFrame:
    """The node of each turn of ``blocks``."""
    digests, before = F.col("turns.digest"), F.col("before")
    each = F.transform("turns", lambda t, i: F.struct(
        F.when(i == BLOCK - 1, F.col("after")).otherwise(_begun(before, digests, i + 1)).alias("node"), _begun(before, digests, i).alias("parent"),
        (F.col("place") * BLOCK + i + 1).alias("depth"), t["chars"].alias("chars")))
    return blocks.select(*values, F.inline(each))


def _node_totals(blocks: DataFrame, totals: dict[str, Callable[[str], Column]]) -> DataFrame:
    """For each node the totals of its members' values: node, parent, depth, chars (of its last text) and the totals."""
    summed = [total(name).alias(name) for name, total in totals.items()]
    same = [F.first(c).alias(c) for c in ("place", "turns", "after")]
    groups = stored(blocks.groupBy("before", "digest").agg(*summed, *same))
    alone = groups.groupBy("before").agg(F.count("*").alias("siblings"), F.first("digest").alias("digest")).where("siblings = 1")
    straight = groups.join(alone, ["before", "digest"], "left_semi")
    parted = _turn_nodes(groups.join(alone, ["before", "digest"], "left_anti"), *totals)
    parted = parted.groupBy("node").agg(*summed, *(F.first(c).alias(c) for c in ("parent", "depth", "chars")))
    columns = ["node", "parent", "depth", "chars", *totals]
    return _turn_nodes(straight, *totals).select(columns).union(parted.select(columns))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of ``turns`` (conv_id, place, role, text), whose places count from 0 in each conversation.

    A node is named by its smallest member, ``conv_id``, and its depth; the root
    has depth 0 and no parent.  ``n_leaves`` counts the childless nodes of its
    subtree, ``saved`` the characters that its conversations repeat: for each
    node below and the node itself, those of its last text times its members
    but one.  ``ends`` has the node at which each conversation ends.

    ``conversations`` lists all ids in the column conv_id, for some may have no
    turn and end at the root; without it these are unknown.  No conversation, no
    nodes.
    """
    known = turns.select("conv_id") if conversations is None else conversations.select("conv_id").where("conv_id IS NOT NULL")
    known = stored(known.distinct())
    chars = F.length("text").cast("long").alias("chars")
    digests = turns.select("conv_id", "place", _digest(F.length("role").cast("string"), F.lit(":"), "role", "text").alias("digest"), chars)
    blocks = digests.groupBy("conv_id", F.expr(f"place DIV {BLOCK}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("place"), F.col("digest"), F.col("chars")))).alias("turns"))
    blocks = stored(blocks.select("conv_id", F.col("block").alias("place"), F.sha2(F.array_join("turns.digest", ""), 256).alias("digest"), "turns"))
    blocks = stored(_with_beginnings(blocks, "turns"))

    members = blocks.withColumn("smallest", F.col("conv_id")).withColumn("n_convs", F.lit(1).cast("long"))
    nodes = stored(_node_totals(members, {"smallest": F.min, "n_convs": F.sum}))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    nodes = stored(nodes.withColumn("saves", (F.col("n_convs") - 1) * F.col("chars")).withColumn("leaf", (F.col("n_children") == 0).cast("long")))

    owned = nodes.groupBy(F.col("smallest").alias("conv_id")).agg(F.sum("saves").alias("saved"), F.sum("leaf").alias("n_leaves"))
    below = _node_totals(blocks.join(owned, "conv_id"), {"saved": F.sum, "n_leaves": F.sum}).select("node", "saved", "n_leaves")
    nodes = running_total(nodes, ["smallest"], ["depth"], F.expr("depth DIV 4096"), "saves", "above").join(below, "node")
    parents = nodes.select(F.col("node").alias("parent"), F.col("smallest").alias("parent_conv_id"))
    first = known.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = first.crossJoin(nodes.agg(
        F.count(F.when(F.col("parent") == ROOT, 1)).alias("n_children"), F.greatest(F.lit(1), F.sum("leaf")).alias("n_leaves"),
        F.coalesce(F.sum("saves"), F.lit(0)).alias("saved")))
    smallest = first.select(F.col("conv_id").alias("_root"))
    # All first turns have the root as parent, which needs no join by key.
    inner = nodes.where(F.col("parent") != ROOT).join(parents, "parent").unionByName(
        nodes.where(F.col("parent") == ROOT).crossJoin(F.broadcast(smallest)).withColumnRenamed("_root", "parent_conv_id"))
    inner = inner.select("node", F.col("smallest").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                         "n_leaves", (F.col("saved") - F.col("above")).alias("saved"))
    root = root.select(F.lit(ROOT).alias("node"), "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast(known.schema["conv_id"].dataType).alias("parent_conv_id"),
                       "n_convs", "n_children", "n_leaves", "saved")

    last = blocks.groupBy("conv_id").agg(F.max_by(F.struct("before", "after", "turns"), "place").alias("last")).select("conv_id", "last.*")
    end = F.when(F.size("turns") == BLOCK, F.col("after")).otherwise(_begun(F.col("before"), F.col("turns.digest"), F.size("turns")))
    ends = known.join(last.select("conv_id", end.alias("node")), "conv_id", "left").fillna(ROOT, ["node"])
    return PrefixTrie(inner.unionByName(root), ends)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node from its lists of ids, which arrive in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if name == node:
                digest.update(b"," + ids.encode())
            else:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(ids.encode())
        yield pa.record_batch({"node": pa.array([n for n, _ in done], pa.string()), "ends_sha256": pa.array([d for _, d in done], pa.string())})
    if digest:
        yield pa.record_batch({"node": [node], "ends_sha256": [digest.hexdigest()]})


def end_digests(ends: DataFrame) -> DataFrame:
    """For each node at which conversations end the SHA-256 of their ids (whole numbers), ascending and joined by commas.

    Ids are joined in short lists before the shuffle; a digest then takes those
    of its node one by one, however many conversations end there.
    """
    lists = ends.groupBy("node", F.expr("conv_id DIV 256").alias("part")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    return lists.repartition("node").sortWithinPartitions("node", "part").select("node", "ids").mapInArrow(_listed, "node string, ends_sha256 string")
