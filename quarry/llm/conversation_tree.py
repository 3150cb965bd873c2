"""The tree of all openings that conversations share.

A node stands for a sequence of turns with which at least one conversation
begins.  The tree tells how much text is read again and again when conversations
are processed one by one, and where they part.

Each turn becomes an id of fixed width, and a conversation the string of its
ids.  Conversations are counted per different string, sorted and dealt to tasks
by range.  A task inserts its strings, some thousands at a time, into an
adaptive radix tree and reads the nodes off at whole turns.  Only nodes on the
way to a tree's first or last string can also occur in another tree; those few
are added up afterwards.  So neither a common opening nor thousands of copies
of a conversation gather in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quarry.llm.radix_tree import RadixTree
from quarry.operators.common import bounded_broadcast
from quarry.session import stored

#: Bytes of a turn's id: half a SHA-256 digest of role and text, then the text's length in characters.
TURN_BYTES = 20
#: Different conversations, and bytes of their ids, that one radix tree holds.
TREE_KEYS, TREE_BYTES = 10_000, 8_000_000
#: Ids in a row that are joined to one text before they are hashed.
ID_BITS = 12

NODES = pa.schema([("path", pa.binary()), ("parent_path", pa.binary()), ("tree", pa.string())] + [
    (name, pa.int64()) for name in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                    "saved_tokens", "text_length")] + [("ends_sha256", pa.string())])
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, each as the hexadecimal id of its role and text.

    ``conversations`` has a row for each turn: ``conv_id``, ``turn``, ``role``
    and ``text``.  A missing ``turn`` comes first; equal ones are ordered by
    role, then by id.  Missing roles and texts are empty.  Rows without a
    ``conv_id`` belong to no conversation."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    turn = F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").alias("turn"), role.alias("role"),
                    F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.length(text)), 8, "0")).alias("id"))
    return (conversations.where("conv_id is not null").select("conv_id", turn.alias("turn"))
            .groupBy("conv_id").agg(F.array_sort(F.collect_list("turn"))["id"].alias("turns")))


@dataclass
class Ending:
    """The conversations with exactly one sequence of turns; ``place`` counts sequences."""

    place: int
    key: bytes
    n_convs: int
    conv_id: int
    ends: str


@dataclass
class Part:
    """What is known of the members of a radix node: their number, smallest id,
    first and last ending, and the rows of the highest tree nodes among them."""

    n_convs: int
    conv_id: int
    first: Ending
    last: Ending
    tops: list[int]
    leaves: int
    saved: int


def _paths(key: bytes) -> list[bytes]:
    """A digest of each beginning of ``key`` in whole turns, the empty one included."""
    state = hashlib.sha256()
    found = [state.digest()]
    for at in range(0, len(key), TURN_BYTES):
        state.update(key[at:at + TURN_BYTES])
        found.append(state.digest())
    return found


def _read_off(tree: RadixTree, last: int, name: str) -> list[dict]:
    """The nodes at whole turns.  Those on the way to the first or the last
    string have a ``path``, and count only what no such node below them counts."""
    rows: list[dict] = []
    parts: dict[int, Part] = {}
    edges: dict[int, list[bytes]] = {}
    for node, start, end in tree.bottom_up():
        below = [parts.pop(id(child)) for child in node.children]
        endings = [e for p in below for e in (p.first, p.last)] + ([node.value] if node.value else [])
        part = Part(sum(p.n_convs for p in below), min(e.conv_id for e in endings),
                    min(endings, key=lambda e: e.place), max(endings, key=lambda e: e.place),
                    [row for p in below for row in p.tops], sum(p.leaves for p in below), sum(p.saved for p in below))
        part.conv_id = min([p.conv_id for p in below] + ([node.value.conv_id] if node.value else []))
        if node.value:
            part.n_convs += node.value.n_convs
        # The byte that leads to a node is part of its stretch; only the root's stretch includes depth 0.
        lowest = 0 if node is tree.root else start // TURN_BYTES + 1
        for depth in range(end // TURN_BYTES, lowest - 1, -1):
            at = depth * TURN_BYTES
            length = int.from_bytes(part.first.key[at - 4:at]) if depth else 0
            row = {"path": None, "parent_path": None, "tree": None, "depth": depth, "conv_id": part.conv_id,
                   "parent_conv_id": None, "n_convs": part.n_convs, "n_children": len(part.tops), "text_length": length,
                   "ends_sha256": node.value.ends if node.value and at == end else NO_ENDS}
            ways = [e for e in (part.first, part.last) if e.place in (0, last)]
            if part.first.place == part.last.place:
                ways = ways[:1]
            if ways:
                for way in ways:
                    edges.setdefault(way.place, _paths(way.key))
                own = edges[ways[0].place]
                row |= {"path": own[depth], "parent_path": own[depth - 1] if depth else None,
                        "tree": f"{name}-{ways[0].place}",
                        "n_children": sum(rows[top]["path"] is None for top in part.tops)}
                if len(ways) == 2:  # on both ways: counted on the first
                    rows.append(row | {"tree": f"{name}-{ways[1].place}", "n_convs": 0, "n_children": 0, "n_leaves": 0,
                                       "saved_tokens": 0})
                row |= {"n_leaves": part.leaves, "saved_tokens": part.saved}
                part.leaves = part.saved = 0
            else:
                part.leaves = part.leaves if part.tops else 1
                part.saved += (part.n_convs - 1) * length
                row |= {"n_leaves": part.leaves, "saved_tokens": part.saved}
            for top in part.tops:
                if row["path"] is None:
                    rows[top]["parent_conv_id"] = part.conv_id
                else:
                    rows[top]["parent_path"] = row["path"]
            part.tops = [len(rows)]
            rows.append(row)
        parts[id(node)] = part
    return rows


def _grow(batches: Iterator[pa.RecordBatch], tree_keys: int) -> Iterator[pa.RecordBatch]:
    """Nodes of radix trees over sorted rows of ``key``, ``n``, ``conv_id`` and ``ids``."""
    from pyspark import TaskContext

    task, trees = TaskContext.get().partitionId(), 0

    def nodes(endings: list[Ending]) -> Iterator[pa.RecordBatch]:
        nonlocal trees
        tree = RadixTree()
        for ending in endings:
            tree.insert(ending.key, ending)
        trees += 1
        rows = _read_off(tree, len(endings) - 1, f"{task}-{trees}")
        yield from pa.Table.from_pylist(rows, NODES).to_batches(max_chunksize=10_000)

    found: list[Ending] = []
    size, digest = 0, hashlib.sha256()
    for batch in batches:
        for row in batch.to_pylist():
            if found and found[-1].key == row["key"]:
                digest.update(b",")
                found[-1].n_convs += row["n"]
            else:
                if found:
                    found[-1].ends = digest.hexdigest()
                if len(found) >= tree_keys or size >= TREE_BYTES:
                    yield from nodes(found)
                    found, size = [], 0
                digest = hashlib.sha256()
                found.append(Ending(len(found), row["key"], row["n"], row["conv_id"], ""))
                size += len(row["key"])
            digest.update(row["ids"].encode())
    if found:
        found[-1].ends = digest.hexdigest()
        yield from nodes(found)


def _joined(edges: DataFrame) -> DataFrame:
    """Nodes that several radix trees may share, each once and with its totals.

    What a node counts goes to all nodes above it.  These lie on the same way to
    a string, so running sums from the bottom up along one such way per node suffice."""
    nodes = edges.groupBy("path").agg(
        F.first("parent_path").alias("parent_path"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"), F.first("text_length").alias("text_length"), F.min("tree").alias("tree"),
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256"))
    below = nodes.groupBy(F.col("parent_path").alias("path")).agg(F.count(F.lit(1)).alias("more"))
    nodes = stored(nodes.join(below, "path", "left").withColumn(
        "n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).drop("more"), "shared-openings")
    own = nodes.select(
        "path", F.col("tree").alias("counted_in"), (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("text_length")).alias("saved"))
    upward = Window.partitionBy("tree").orderBy(F.desc("depth"))
    here = F.col("tree") == F.col("counted_in")
    totals = edges.select("tree", "depth", "path").join(own, "path").select(
        "path", *[F.sum(F.when(here, F.col(c)).otherwise(0)).over(upward).alias(c) for c in ("leaves", "saved")]
    ).groupBy("path").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    return nodes.drop("n_leaves", "saved_tokens").join(totals, "path")


def shared_openings(sequences: DataFrame, tree_keys: int = TREE_KEYS) -> DataFrame:
    """Every different opening of the ``sequences`` (see ``turn_sequences``), from the empty one on.

    Per node: ``conv_id``, the smallest of its ``n_convs`` conversations, those
    that begin with it; ``depth`` in turns; ``parent_conv_id``; ``n_children``; ``n_leaves``, the childless nodes
    in its subtree, itself included; ``saved_tokens``, the characters of
    the subtree's turns that need not be processed again, where each node's last
    turn is processed once for all its conversations; ``ends_sha256``, the hash
    of the ids of conversations that end there, ascending and comma-joined.

    Conversations without turns belong to the root alone.  Equal conversations
    share all their nodes.  Without conversations there are no nodes."""
    block = F.shiftright("conv_id", ID_BITS)
    keys = stored(
        sequences.select("conv_id", F.unhex(F.array_join("turns", "")).alias("key"), block.alias("block"))
        .groupBy("key", "block").agg(
            F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"),
            F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")), "conversation-keys")
    found = stored(keys.repartitionByRange("key").sortWithinPartitions("key", "block")
                   .select("key", "n", "conv_id", "ids").mapInArrow(partial(_grow, tree_keys=tree_keys), from_arrow_schema(NODES)), "conversation-nodes")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    shared = stored(_joined(found.where("path is not null")), "joined-openings")
    parents = bounded_broadcast(shared.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("above")))
    whole = found.where("path is null")
    next_to = whole.where("parent_path is not null").drop("path", "tree").unionByName(
        shared.withColumn("parent_conv_id", F.lit(None).cast("long")).drop("path", "tree"))
    return whole.where("parent_path is null").select(columns).unionByName(
        next_to.join(parents, "parent_path", "left").withColumn("parent_conv_id", F.col("above")).select(columns))
