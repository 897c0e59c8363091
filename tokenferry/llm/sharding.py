"""Sharding by histogram sort: equal bytes per shard with one exchange.

Documents are ordered by a hash of their text, then of their id, so copies are
neighbours.  Splitters are found by counting exact bytes below candidate keys:
first between 256 equal ranges of the key space, then only inside the ranges a
splitter falls in, until each splitter is near enough to its target.  A group
of equal texts stays together unless it is too large for that.  Only counts
reach the driver, at most 256 for each splitter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenferry.llm.rows import named, read, staged

SHARDS = 16
#: Stretches that a shard is sorted in, each by one task.
STRETCHES = 8
#: How far a splitter may lie from its target, in parts of a shard, and how far
#: it may to keep a group of equal texts together.
TOLERANCE, GROUP_TOLERANCE = 0.002, 0.025

Edge = tuple[int, int]  # text hash, id hash


def sized(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, size, checksum and order key of each row, without the text."""
    text = F.coalesce(named(text_col).cast("string"), F.lit(""))
    return docs.select(
        named(id_col).cast("long").alias("doc_id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("t"),
        F.xxhash64(named(id_col).cast("long")).alias("d"),
    )


def _counts(keyed: DataFrame, within: list[tuple[int, int | None]], level: int) -> dict:
    """Bytes, rows and the span of text hashes of each range one level below
    the given ones; level 0 to 7 cut the text hash, 8 to 15 the id hash."""
    part = F.shiftright("t" if level < 8 else "d", 56 - 8 * (level % 8))
    if level == 0:
        rows = keyed.withColumn("outer", F.lit(0))
    elif level < 8:
        rows = keyed.withColumn("outer", F.shiftright("t", 64 - 8 * level)).where(F.col("outer").isin([o for o, _ in within]))
    elif level == 8:
        rows = keyed.withColumn("outer", F.col("t")).where(F.col("outer").isin([o for o, _ in within]))
    else:
        pairs = [F.struct(F.lit(t).alias("t"), F.lit(o).alias("o")) for t, o in within]
        own = F.struct("t", F.shiftright("d", 64 - 8 * (level % 8)).alias("o"))
        rows = keyed.withColumn("outer", own).where(F.array_contains(F.array(*pairs), own))
    found: dict = {}
    for r in rows.groupBy("outer", part.alias("part")).agg(F.sum("size").alias("b"), F.count("*").alias("n"), F.min("t").alias("low"), F.max("t").alias("high"), F.min("d").alias("d0"), F.max("d").alias("d1")).collect():
        outer = tuple(r.outer) if level > 8 else r.outer
        found.setdefault(outer, []).append(r)
    return {k: sorted(v, key=lambda r: r.part) for k, v in found.items()}


def splitters(keyed: DataFrame, parts: int, shards: int) -> list[tuple[Edge, int]]:
    """The first key of each stretch after the first, and the rows before it."""
    total = keyed.agg(F.sum("size")).first()[0] or 0
    near, near_group = TOLERANCE * total / shards, GROUP_TOLERANCE * total / shards
    open_at = {0: [(total * i / parts, 0, 0) for i in range(1, parts)]}
    found: list[tuple[Edge, int]] = []
    todo = {0: open_at} if total else {}
    while todo:
        level = min(todo)
        wanted = todo.pop(level)
        counted = _counts(keyed, [k if level > 8 else (k, None) for k in wanted], level)
        for outer, targets in wanted.items():
            ranges = counted[outer]
            for target, bytes_before, rows_before in targets:
                i = 0
                while i < len(ranges) - 1 and bytes_before + ranges[i].b <= target:
                    bytes_before, rows_before, i = bytes_before + ranges[i].b, rows_before + ranges[i].n, i + 1
                r = ranges[i]
                after = bytes_before + r.b
                low, high = (r.low, r.d0), r
                one_text, one_row = r.low == r.high, r.low == r.high and r.d0 == r.d1
                miss = min(target - bytes_before, after - target)
                if one_row or miss <= (near_group if one_text and level < 8 else near):
                    floor = r.low if level < 8 else None
                    if target - bytes_before <= after - target:
                        edge = (floor, -(1 << 63)) if level < 8 else low
                        found.append((edge, rows_before))
                    else:
                        edge = (r.high, (1 << 63) - 1) if level < 8 else (r.high, r.d1 + 1)
                        found.append((edge, rows_before + r.n))
                else:
                    down = 8 if one_text and level < 8 else level + 1
                    key = r.low if down == 8 else r.part if down < 8 else (r.low, r.part)
                    todo.setdefault(down, {}).setdefault(key, []).append((target, bytes_before, rows_before))
    return sorted(found)


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and the row's ``slot`` in it.

    Shards hold nearly equal bytes.  A null text has size 1 like an empty one
    and is its copy.  Repeated rows (one text, one id) stay in one shard.  With
    few documents shards differ by as much as a document, and may be empty.
    """
    keyed = staged(sized(docs, id_col, text_col), "sizes")
    parts = shards * STRETCHES
    edges = splitters(keyed, parts, shards) or [((0, 0), 0)] * (parts - 1)
    key: Column = F.struct("t", "d")
    bounds = F.array(*(F.struct(F.lit(t).cast("long").alias("t"), F.lit(d).cast("long").alias("d")) for (t, d), _ in edges))
    stretch = F.size(F.filter(bounds, lambda edge: edge <= key))
    before = [0, *(rows for _, rows in edges)]
    inner = F.array(*(F.lit(before[i] - before[i - i % STRETCHES]).cast("long") for i in range(parts)))
    placed = keyed.withColumn("stretch", stretch)
    rank = F.row_number().over(Window.partitionBy("stretch").orderBy("t", "d"))
    return placed.select(
        "doc_id", "size", "text_crc32",
        F.floor(F.col("stretch") / STRETCHES).cast("int").alias("shard"),
        (F.element_at(inner, F.col("stretch") + 1) + rank - 1).alias("slot"),
    )


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    found = assign_shards(read(spark, sf_dir, "documents"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
