"""Prefix tree of conversations: how many begin alike, and what sharing those beginnings saves.

A turn is represented by a 128-bit id of its role and text. Conversations are dealt to
tasks by ranges of their id sequences, so that those with a common beginning lie side by
side. Each task works through its range in blocks: a padded matrix of turn ids, sorted by
numpy. Where a column or any before it changes from one row to the next, a node of that
depth starts, and sums over the rows between starts describe all nodes at once. Only the
nodes on a block's first and last row can go on in another block. These carry an id made
from their turns, by which Spark adds up their parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcycle.llm.tables import written

BLOCK_CELLS = 1 << 20
TURNS_PER_RANGE = 1_000_000
ID_BYTES = 16
ROOT = bytes(ID_BYTES)
# A node, or the part of one that lies in a block. ``node`` is null for nodes that are complete, ``parent`` for
# those with a complete parent. Rows with ``edge`` hold the last or first conversation of a task instead.
PARTS = ("node binary, parent binary, part long, depth long, conv_id long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, members array<long>, edge int, ids binary, chars array<long>")


def turn_sequences(turns: DataFrame) -> DataFrame:
    """Per conversation ``conv_id`` and ``turns``: structs of a turn's ``id`` and its text's length ``chars``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts are empty. Turns are in order
    of their number, null first; ties by role and the beginning of the text, then by id. Repeated rows stay,
    rows without a conversation go. Texts themselves are not moved.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    code = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", role.alias("role"), F.left(text, F.lit(64)).alias("start"), code.alias("id"),
                    F.length(text).cast("long").alias("chars"))
    grouped = turns.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.withColumn("turns", F.transform("turns", lambda t: F.struct(t["id"].alias("id"), t["chars"].alias("chars"))))


def _path(ids: bytes, depth: int) -> list[bytes]:
    """Node ids along a conversation, from the root to ``depth``."""
    path = [ROOT]
    for at in range(0, depth * ID_BYTES, ID_BYTES):
        path.append(hashlib.blake2b(path[-1] + ids[at:at + ID_BYTES], digest_size=ID_BYTES).digest())
    return path


def _seam(before: bytes, ids: bytes, chars: np.ndarray, part: int) -> list[tuple]:
    """Corrections for the nodes shared by neighbouring conversations of two blocks.

    Each block counts as if nothing came before or after it. So a child that goes on is counted twice, the
    text of a shared turn is not yet saved, and a conversation that the next one continues passes for a leaf.
    """
    width = min(len(before), len(ids)) // ID_BYTES
    one, other = (np.frombuffer(x, np.uint64).reshape(-1, 2)[:width] for x in (before, ids))
    differ = np.flatnonzero((one != other).any(axis=1))
    shared = int(differ[0]) if len(differ) else width
    continued = -1 if shared * ID_BYTES == len(before) else 0
    saved = np.append(np.cumsum(chars[:shared][::-1])[::-1], 0)
    saved = np.append(saved[0], saved[:shared])
    return [(node, None, part, depth, None, None, 0, -1 if depth < shared else 0, continued, int(saved[depth]), [], None,
             None, None) for depth, node in enumerate(_path(ids, shared))]


def _block(convs: np.ndarray, ids: list[bytes], chars: np.ndarray, lengths: np.ndarray, part: int) -> pa.RecordBatch:
    """All nodes of some conversations, given with their turn ids and the concatenated ``chars`` of their turns."""
    rows, width = len(convs), int(lengths.max(initial=0))
    inside = np.arange(width) < lengths[:, None]
    codes = np.zeros((rows, width, 2), np.uint64)
    codes[inside] = np.frombuffer(b"".join(ids), ">u8").reshape(-1, 2)
    sizes = np.zeros((rows, width + 1), np.int64)
    sizes[:, 1:][inside] = chars
    order = np.lexsort([convs, *codes.reshape(rows, 2 * width).T[::-1]])
    convs, codes, sizes, lengths, inside = convs[order], codes[order], sizes[order], lengths[order], inside[order]

    # changed[i, d]: row i begins another node of depth d than the row before
    changed = np.zeros((rows, width + 2), bool)
    changed[0] = True
    np.logical_or.accumulate((codes[1:] != codes[:-1]).any(axis=2), axis=1, out=changed[1:, 1:-1])
    shared = np.minimum((~changed[:, :-1]).sum(axis=1) - 1, lengths)
    leaf = np.append(shared[1:] < lengths[:-1], True)
    total = np.cumsum(sizes, axis=1)
    saved_before = total[np.arange(rows), np.maximum(shared, 0)]
    first, last = (_path(ids[order[k]], int(lengths[k])) for k in (0, -1))

    numbers: list[list[np.ndarray]] = [[] for _ in range(7)]
    nodes, parents, members = [], [], []
    above = (np.zeros(1, np.int64), np.ones(1, np.int64), np.zeros(1, bool))  # starts, names and openness one level up
    for depth in range(width + 1):
        starts = np.flatnonzero(changed[:, depth])
        real = lengths[starts] >= depth
        ends = np.append(starts[1:], rows)
        child = changed[:, depth + 1] & (lengths > depth)
        saved = np.maximum(saved_before - (total[:, depth - 1] if depth else 0), 0)
        names = np.minimum.reduceat(convs, starts)
        is_open = (starts == 0) | (ends == rows)
        ended, children, leaves, saved = (np.add.reduceat(flags.astype(np.int64), starts)
                                          for flags in (lengths == depth, child, leaf, saved))
        up = np.searchsorted(above[0], starts, side="right") - 1
        for column, values in zip(numbers, (np.full(len(starts), depth), names, above[1][up], ends - starts, children,
                                            leaves, saved)):
            column.append(values[real])
        for start, count, open_node, up_start, open_parent in zip(
                *(x[real].tolist() for x in (starts, ended, is_open, above[0][up], above[2][up]))):
            nodes.append((last if start else first)[depth] if open_node else None)
            parents.append((last if up_start else first)[depth - 1] if open_parent else None)
            members.append(convs[start:start + count])
        above = (starts, names, is_open)
    depth, names, parent, *sums = (np.concatenate(column) for column in numbers)
    unnamed = np.array([p is not None for p in parents]) | (depth == 0)
    offsets = np.append(0, np.cumsum([len(m) for m in members])).astype(np.int32)
    return _rows([nodes, parents, np.full(len(depth), part), depth, names, pa.array(parent, mask=unnamed), *sums,
                  pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(members))),
                  *[pa.nulls(len(depth))] * 3])


_SCHEMA = pa.schema([(f.split()[0], {"binary": pa.binary(), "long": pa.int64(), "int": pa.int32(),
                                     "array<long>": pa.list_(pa.int64())}[f.split()[1]]) for f in PARTS.split(", ")])


def _rows(columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
                                       for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)


def _describe_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Node parts of one task's sorted conversations, block by block, then its first and last conversation."""
    part = TaskContext.get().partitionId() << 32
    opening = before = None
    for batch in batches:
        convs = batch.column(0).to_numpy()
        keys, chars = batch.column(1), batch.column(2)
        lengths = np.diff(chars.offsets.to_numpy())
        flat, at = chars.flatten().to_numpy(), np.append(0, np.cumsum(lengths))
        low = 0
        while low < len(batch):
            cells = np.maximum.accumulate(lengths[low:]) * np.arange(1, len(batch) - low + 1)
            high = low + max(1, int(np.searchsorted(cells, BLOCK_CELLS, side="right")))
            ids = keys[low:high].to_pylist()
            leading = flat[at[low]:at[low + 1]]
            if before is None:
                opening = (None, None, part, *[None] * 8, 0, ids[0], leading)
            else:
                seam = _seam(before, ids[0], leading, part)
                yield _rows(list(zip(*seam)))
            yield _block(convs[low:high], ids, flat[at[low]:at[high]], lengths[low:high], part)
            before, low, part = ids[-1], high, part + 1
    if opening is not None:
        yield _rows(list(zip(opening, (None, None, part, *[None] * 8, 1, before, None))))


def _join_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for before, ids, chars, part in zip(*(batch.column(k).to_pylist() for k in range(4))):
            yield _rows(list(zip(*_seam(before, ids, np.array(chars, np.int64), part))))


def prefix_tree(sequences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the conversations that end in each.

    ``sequences`` has one row per conversation, as ``turn_sequences`` gives them; one without turns ends in the
    root. Every distinct sequence of first turns is a node, named by its smallest member ``conv_id`` and its
    ``depth``. Nodes have ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (in their subtree)
    and ``saved_tokens`` (characters that the members repeat, in their subtree). The second table lists ``members``
    in ascending order, in several rows (by ``part``) where many end in one node. No conversations, no nodes.
    A conversation's turn ids are one row, 24 bytes a turn.
    """
    keyed = written(sequences.select(
        "conv_id", F.coalesce(F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), "")), F.lit(b"")).alias("ids"),
        F.transform("turns", lambda t: t["chars"]).alias("chars")), "turn-ids")
    turns = keyed.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    ranges = keyed.repartitionByRange(1 + turns // TURNS_PER_RANGE, "ids", "conv_id").sortWithinPartitions("ids", "conv_id")
    parts = written(ranges.mapInArrow(_describe_range, PARTS), "tree-parts")

    in_order = Window.orderBy("part", "edge")  # two rows per task
    edges = parts.where("edge IS NOT NULL").select("part", "edge", "ids", "chars", F.lag("ids").over(in_order).alias("before"))
    seams = edges.where("edge = 0 AND before IS NOT NULL").select("before", "ids", "chars", "part")
    seams = seams.mapInArrow(_join_ranges, PARTS)
    nodes = parts.where("edge IS NULL")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    open_nodes = written(nodes.where("node IS NOT NULL").unionByName(seams).groupBy("node", "depth").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), *sums), "open-nodes")
    names = open_nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    whole = nodes.where("node IS NULL")
    unnamed = whole.where("parent IS NOT NULL").select("parent", *columns).drop("parent_conv_id").unionByName(
        open_nodes.where("depth > 0").select("parent", *columns[:2], *columns[3:]))
    root = open_nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    tree = whole.where("parent IS NULL").select(*columns).unionByName(root.select(*columns)).unionByName(
        unnamed.join(names, "parent").select(*columns))

    ended = nodes.where(F.size("members") > 0)
    ends = ended.where("node IS NULL").select("conv_id", "depth", "part", "members").unionByName(
        ended.drop("conv_id").join(open_nodes.select("node", "conv_id"), "node").select("conv_id", "depth", "part", "members"))
    return tree, ends


def add_end_digests(tree: DataFrame, ends: DataFrame) -> DataFrame:
    """Add ``ends_sha256``: of the ids of the conversations that end in each node, ascending and joined by commas.

    The ids of a node pass by in order and are never gathered.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []
        for batch in batches:
            for conv_id, depth, members in zip(*(batch.column(k).to_pylist() for k in range(3))):
                text = ",".join(map(str, members)).encode()
                if (conv_id, depth) == node:
                    state.update(b"," + text)
                else:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = (conv_id, depth), hashlib.sha256(text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["conv_id", "depth", "ends_sha256"])
                done = []
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, state.hexdigest())],
                                             names=["conv_id", "depth", "ends_sha256"])

    ordered = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
    digests = ordered.select("conv_id", "depth", "members").mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")
    return tree.join(digests, ["conv_id", "depth"], "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
