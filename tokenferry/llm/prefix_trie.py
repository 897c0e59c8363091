"""The tree of shared openings of conversations.

Conversations that begin with the same turns share work: a node of the tree is a
distinct opening, and its members are the conversations that begin with it.

Every turn becomes a digest, and conversations are sorted by their digests over
all tasks.  A block of neighbours holds a part of the tree, written as balanced
parentheses, where the end of a subtree is found through the smallest excess of
ranges, its childless nodes are pairs ``()`` and its sums are differences of
running totals.  Openings on the edge of a block go on in the next one; these
few rows are put together afterwards, less what both blocks counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenferry.llm.rows import named, sent_if_small, slices, staged

#: About how many turns are encoded together, and positions under one range of
#: the excess search.
BLOCK_TURNS, RANGE = 1 << 17, 32
_DIGEST = 16


def conversation_paths(turns: DataFrame, conversations: DataFrame | None, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``conv_id``, the digests of its turns in order, and the bytes of their texts."""
    role, text = (F.coalesce(named(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    conv = named(id_col).cast("long").alias("conv_id")
    turn = F.struct(named(turn_col).alias("turn"), digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    rows = turns.select(conv, turn.alias("t")).where("conv_id is not null")
    found = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    if conversations is not None:
        found = conversations.select(conv).where("conv_id is not null").distinct().join(found, "conv_id", "left")
    path = F.unhex(F.array_join(F.transform("t", lambda t: F.hex(t["digest"])), ""))
    return found.select("conv_id", F.coalesce(path, F.lit(b"")).alias("path"), F.coalesce("t.bytes", F.array().cast("array<long>")).alias("bytes"))


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """For each opening parenthesis the one that closes it: the next position whose
    excess is lower, searched in its own range, then in ever wider ones."""
    levels = [excess]
    while len(levels[-1]) > 1:
        short = -len(levels[-1]) % RANGE
        levels[-1] = np.concatenate([levels[-1], np.full(short, np.iinfo(excess.dtype).max, excess.dtype)]).reshape(-1, RANGE)
        levels.append(levels[-1].min(axis=1))
    target, at = excess[opens] - 1, opens.copy()
    height = np.full(len(opens), -1)

    def search(level: int, some: np.ndarray, ranges: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low = (levels[level][ranges] <= target[some, None]) & (np.arange(RANGE) >= start[:, None])
        return low.any(axis=1), ranges * RANGE + low.argmax(axis=1)

    for level in range(len(levels) - 1):
        some = np.flatnonzero(height < 0)
        ranges = at[some] // RANGE
        hit, place = search(level, some, ranges, at[some] % RANGE + 1)
        at[some] = np.where(hit, place, ranges)
        height[some[hit]] = level
    for level in range(len(levels) - 2, 0, -1):
        some = np.flatnonzero(height >= level)
        at[some] = search(level - 1, some, at[some], np.zeros(len(some), int))[1]
    return at


def _shared(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // _DIGEST
    return next(i for i in range(n // _DIGEST) if a[i * _DIGEST : (i + 1) * _DIGEST] != b[i * _DIGEST : (i + 1) * _DIGEST])


def _joined(ids: np.ndarray) -> bytes:
    return ",".join(map(str, ids.tolist())).encode()


_NO_ENDS = hashlib.sha256(b"").hexdigest()
#: ``key`` and ``parent`` are set for openings that neighbouring blocks may share;
#: of those, ``ends`` holds the ids themselves and ``above`` the bytes of the turns before.
BLOCKS = (
    "block long, key binary, parent binary, parent_conv_id long, last boolean, above long, bytes long, conv_id long, depth long, "
    "n_convs long, n_children long, n_leaves long, told long, once long, ends binary"
)
_TYPES = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}


def encoded_block(block: int, ids: np.ndarray, paths: list[bytes], sizes: np.ndarray) -> pa.RecordBatch:
    """The nodes of the tree of sorted conversations, in the layout of ``BLOCKS``."""
    lengths = np.array([len(p) // _DIGEST for p in paths])
    common = np.array([0, *map(_shared, paths, paths[1:])])
    steps = np.column_stack([np.concatenate([[0], lengths[:-1]]) - common, lengths - common])
    signs = np.repeat(np.tile([-1, 1], len(paths)), steps.ravel())
    signs = np.concatenate([[1], signs, np.full(lengths[-1] + 1, -1)])
    excess = np.cumsum(signs, dtype=np.int32)
    opens = np.flatnonzero(signs > 0)
    close = find_close(excess, opens)
    depth = excess[opens].astype(np.int64) - 1

    own = np.cumsum(steps.sum(axis=1))  # where each conversation's last turn opens
    first, behind = np.searchsorted(own, opens), np.searchsorted(own, close)
    members = behind - first
    smallest = np.minimum.reduceat(np.append(ids, ids[-1]), np.column_stack([first, behind]).ravel())[::2]
    ending = np.searchsorted(own, opens, "right")  # conversations first..ending stop here
    begins = np.cumsum(np.concatenate([[0], lengths]))
    size = np.where(depth > 0, np.append(sizes, 0)[begins[first] + np.maximum(depth, 1) - 1], 0)

    nodes = np.arange(len(opens))
    inside = np.searchsorted(opens, close)  # nodes of the subtree: from the node to here
    running = [np.concatenate([[0], np.cumsum(v)]) for v in (signs[opens + 1] < 0, members * size, size)]
    leaves, told, once = (total[inside] - total[nodes] for total in running)
    by_depth = np.argsort(depth, kind="stable")
    places = depth[by_depth] * len(nodes) + by_depth
    parent = by_depth[np.maximum(np.searchsorted(places, (depth - 1) * len(nodes) + nodes) - 1, 0)]
    children = np.bincount(parent[1:], minlength=len(nodes))

    keys: dict[int, bytes] = {}
    above: dict[int, int] = {}
    last = np.zeros(len(nodes), bool)
    for path, conversation in ((paths[0], 0), (paths[-1], len(paths) - 1)):
        on_path = nodes[(first <= conversation) & (conversation < behind)]
        digest, total = hashlib.sha256(), 0
        for node in on_path.tolist():
            digest.update(path[max(0, depth[node] - 1) * _DIGEST : depth[node] * _DIGEST])
            keys[node], above[node] = digest.digest(), total
            total += int(size[node])
    last[on_path[-1]] = True
    ends = [_joined(ids[a:b]) if b > a else b"" for a, b in zip(first.tolist(), ending.tolist(), strict=True)]
    ends = [e if k in keys else (hashlib.sha256(e).hexdigest() if e else _NO_ENDS).encode() for k, e in enumerate(ends)]
    parents = parent.tolist()
    columns = [
        np.full(len(nodes), block),
        [keys.get(k) for k in nodes.tolist()],
        [keys.get(p) if k else None for k, p in enumerate(parents)],
        pa.array(smallest[parent], mask=np.isin(parent, list(keys))),
        last,
        [above.get(k) for k in nodes.tolist()],
        *(size, smallest, depth, members, children, leaves, told, once),
        ends,
    ]
    fields = [c.split() for c in BLOCKS.split(", ")]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, _TYPES[t]) for c, (_, t) in zip(columns, fields, strict=True)], [n for n, _ in fields])


def _blocks(block_turns: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, waiting, turns = TaskContext.get().partitionId() << 32, [], 0
        for part in slices(batches, max(1, block_turns >> 7)):
            waiting.append(part)
            turns += part.num_rows + len(part.column(2).flatten())
            if turns > block_turns:
                yield encoded_block(block, *_columns(waiting))
                block, waiting, turns = block + 1, [], 0
        if waiting:
            yield encoded_block(block, *_columns(waiting))

    return run


def _columns(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    sizes = [p.column(2).flatten().to_numpy(zero_copy_only=False) for p in parts]
    return np.concatenate([p.column(0).to_numpy() for p in parts]), [x for p in parts for x in p.column(1).to_pylist()], np.concatenate(sizes)


def _ends_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids of each key, whose parts follow each other."""
    current, digest = None, hashlib.sha256()
    for batch in batches:
        for key, ends in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if key != current:
                if current is not None:
                    yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["key", "ends"])
                current, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ends.as_py())
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["key", "ends"])


def _merged(edges: DataFrame) -> DataFrame:
    """One row for each opening that stands on the edge of blocks."""
    before = Window.partitionBy("key").orderBy("block")
    rows = edges.withColumn("ended", F.lag("last").over(before))  # null where the opening is new
    deepest = F.max(F.struct("depth", (F.col("above") + F.col("bytes")).alias("upto"), "ended")).alias("shared")
    twice = rows.where("ended is not null").groupBy("block").agg(deepest)
    rows = rows.join(sent_if_small(twice), "block", "left").withColumn("again", F.col("ended").isNotNull())

    def counted(column: str, both: str) -> F.Column:
        return F.sum(F.col(column) - F.when(F.col("again"), F.expr(both).cast("long")).otherwise(0)).alias(column)

    numbers = rows.groupBy("key").agg(
        F.first("parent").alias("parent"),
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.sum("n_convs").alias("n_convs"),
        counted("n_children", "depth < shared.depth"),
        counted("n_leaves", "shared.ended"),
        F.sum("told").alias("told"),
        counted("once", "shared.upto - above"),
    )
    ends = edges.where(F.octet_length("ends") > 0).select("key", "ends", "block").repartition("key").sortWithinPartitions("key", "block")
    digests = ends.select("key", "ends").mapInArrow(_ends_digests, "key binary, ends string")
    return numbers.join(digests, "key", "left").withColumn("ends", F.coalesce("ends", F.lit(_NO_ENDS)))


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """One row per distinct opening of the conversations, the empty one included.

    ``conv_id`` is the smallest member, ``parent_conv_id`` that of the opening one
    turn shorter; ``saved_bytes`` is what the subtree saves if every shared text
    is kept once; ``ends_sha256`` digests the ids of conversations that end here.

    Turns are taken in order of ``turn``, null first, and by content where that
    is equal; repeated rows are turns of their own.  A null role or text is an
    empty one.  Rows without a conversation id belong to none and are left out.
    ``conversations`` may name more ids, which then have no turns.  Without
    any conversation there is no row.
    """
    paths = conversation_paths(turns, conversations, id_col, turn_col, role_col, text_col)
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    blocks = staged(ordered.mapInArrow(_blocks(block_turns), BLOCKS), "opening-blocks")
    edges = staged(_merged(blocks.where("key is not null")), "shared-openings")
    columns = ["parent", "parent_conv_id", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "told", "once", "ends"]
    nodes = blocks.where("key is null").withColumn("ends", F.col("ends").cast("string")).select(*columns)
    nodes = nodes.unionByName(edges.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns))
    above = edges.select(F.col("key").alias("parent"), F.col("conv_id").alias("above_conv_id"))
    return nodes.join(sent_if_small(above), "parent", "left").select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "above_conv_id").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("told") - F.col("once")).alias("saved_bytes"),
        F.col("ends").alias("ends_sha256"),
    )
