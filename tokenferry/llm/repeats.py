"""Removal of long repeated strings, by suffix sorting.

A string of ``WINDOW`` bytes that starts anywhere else too is removed wherever
it stands.  Windows are brought together by the smallest hash among the shorter
strings in them, which equal windows share; neighbouring windows mostly share
it as well, so a text falls into stretches, and only stretches whose hash
occurs again are looked at.  A stretch that has an exact copy is repeated as a
whole.  The others, with what they met, are sorted by suffix, where equal
windows are neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenferry.llm.rows import id_and_bytes, named, read, row_key, sent_if_small, slices, staged
from tokenferry.llm.suffix_sort import suffix_order

WINDOW = 200
#: Hashed strings per window, a power of two, and their length.
HASHES = 128
HASHED = WINDOW - HASHES + 1
#: Windows of a text looked at together.
CHUNK = 1 << 16
#: Bytes sorted together, few enough for a processor's cache, and different
#: stretches with one hash beyond which their windows are compared one by one,
#: over all tasks.
SORTED_BYTES = 1 << 13
CROWDED = 500
#: A byte that no UTF-8 text contains.
_GAP = b"\xff"

STRETCHES = "id long, t long, hash long, content long, start long, n int, inner boolean"


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value per byte, and powers of an odd number and of its inverse."""
    n, base = CHUNK + WINDOW, 0x9E3779B97F4A7C15
    up, down = np.full(n, base, np.uint64), np.full(n, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64), np.cumprod(up), np.cumprod(down)


def _mixed(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def stretches(text: bytes) -> tuple[np.ndarray, ...]:
    """Hash, content hash, first window, number of windows, and whether the hash
    occurs twice inside, of each stretch of windows with one smallest hash."""
    values, up, down = _tables()
    found = []
    for at in range(0, len(text) - WINDOW + 1, CHUNK):
        data = np.frombuffer(text, np.uint8, min(CHUNK + WINDOW - 1, len(text) - at), at)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * up[: len(data)])])
        low = _mixed((sums[HASHED:] - sums[:-HASHED]) * down[: len(data) - HASHED + 1])
        twice, span = np.zeros(len(low), bool), 1
        while span < HASHES:
            a, b = low[:-span], low[span:]
            twice = np.where(a == b, True, np.where(a < b, twice[:-span], twice[span:]))
            low, span = np.minimum(a, b), 2 * span
        begins = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
        ends = np.append(begins[1:], len(low))
        inner = np.maximum.reduceat(twice, begins) | (ends - begins > HASHES)
        content = _mixed((sums[ends + WINDOW - 1] - sums[begins]) * down[begins] + (ends - begins).astype(np.uint64))
        found.append((low[begins].view(np.int64), content.view(np.int64), begins + at, (ends - begins).astype(np.int32), inner))
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else ()


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        ids, hashes, texts = (c.to_pylist() for c in part.columns)
        found = [(i, t, s) for i, t, text in zip(ids, hashes, texts, strict=True) if (s := stretches(text))]
        if found:
            lengths = [len(s[0]) for _, _, s in found]
            own = [np.repeat(np.array([f[k] for f in found], np.int64), lengths) for k in (0, 1)]
            columns = own + [np.concatenate(c) for c in zip(*(s for _, _, s in found), strict=True)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), [c.split()[0] for c in STRETCHES.split(", ")])


def repeated_windows(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, which of its windows stand anywhere else in the texts."""
    joined = _GAP.join(texts)
    whole = np.zeros(len(joined) + 1, bool)  # starts of windows that lie in one text
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    for a, t in zip(begins.tolist(), texts, strict=False):
        whole[a : a + len(t) - WINDOW + 1] = True
    order = np.array(suffix_order(joined), np.int64)
    starts = order[whole[order]].tolist()  # equal windows are neighbours here
    again = np.zeros(len(joined) + 1, bool)
    for a, b in zip(starts, starts[1:], strict=False):
        if joined[a : a + WINDOW] == joined[b : b + WINDOW]:
            again[a] = again[b] = True
    return [again[a : a + len(t) - WINDOW + 1] for a, t in zip(begins.tolist(), texts, strict=False)]


def _runs(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return [{"a": a, "b": b} for a, b in edges.reshape(-1, 2).tolist()]


MARKS = "hash long, content long, runs array<struct<a:int,b:int>>"
_RUNS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))


def _sorted_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of stretches that come in order of their hash."""
    hashes: list[int] = []
    contents: list[int] = []
    texts: list[bytes] = []
    size = 0

    def marks() -> pa.RecordBatch:
        runs = [_runs(w) for w in repeated_windows(texts)]
        return pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(contents, pa.int64()), pa.array(runs, _RUNS)], ["hash", "content", "runs"])

    for part in slices(batches):
        for h, content, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
            if size > SORTED_BYTES and h != hashes[-1]:
                yield marks()
                hashes, contents, texts, size = [], [], [], 0
            hashes.append(h)
            contents.append(content)
            texts.append(text)
            size += len(text)
    if texts:
        yield marks()


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, 64):
        rows = [
            (h, content, i, hashlib.md5(text[i : i + WINDOW], usedforsecurity=False).digest())
            for h, content, text in zip(*(c.to_pylist() for c in part.columns), strict=True)
            for i in range(len(text) - WINDOW + 1)
        ]
        types = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["hash", "content", "at", "window"])


def _window_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lists of single windows as runs of neighbours."""
    for part in slices(batches):
        runs = []
        for places in part.column(2):
            at = places.values.to_numpy()
            flags = np.zeros(at.max() + 1, bool)
            flags[at] = True
            runs.append(_runs(flags))
        yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(runs, _RUNS)], ["hash", "content", "runs"])


def _texts_of(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """``hash``, ``content`` and the bytes of the stretches in ``wanted``."""
    by_text = staged(wanted.groupBy("id", "t").agg(F.collect_list(F.struct("hash", "content", "start", "n")).alias("parts")), "stretches-by-text")
    texts = keyed.join(sent_if_small(by_text.select("id", "t")), ["id", "t"], "left_semi").dropDuplicates(["id", "t"])
    parts = texts.join(by_text, ["id", "t"]).select("text", F.explode("parts").alias("p"))
    return parts.select("p.hash", "p.content", F.expr("substring(text, cast(p.start + 1 as int), p.n + %d)" % (WINDOW - 1)).alias("text"))


def repeated_spans(keyed: DataFrame) -> DataFrame:
    """``id``, ``t`` and the repeated windows, as ``spans(a, b)`` of their starts,
    of each text in ``keyed(id, t, text)`` that has any."""
    every = staged(keyed.mapInArrow(_stretch_rows, STRETCHES), "stretches")
    again = every.groupBy("hash").agg(F.sum(F.when(F.col("inner"), 2).otherwise(1)).alias("n")).where("n > 1")
    met = staged(every.drop("inner").join(again.select("hash"), "hash", "left_semi"), "met-stretches")
    place = F.min(F.struct("id", "t", "start", "n")).alias("place")
    contents = staged(met.groupBy("hash", "content").agg(F.count("*").alias("copies"), place), "contents")
    crowd = contents.groupBy("hash").agg(F.min("copies").alias("fewest"), F.count("*").alias("crowd")).where("fewest = 1")
    texts = staged(_texts_of(keyed, contents.join(crowd.select("hash"), "hash", "left_semi").select("hash", "content", "place.*")), "stretch-texts")
    crowded = sent_if_small(crowd.where(F.col("crowd") > CROWDED).select("hash"))
    in_order = texts.join(crowded, "hash", "left_anti").repartition("hash").sortWithinPartitions("hash", "content")
    marks = in_order.mapInArrow(_sorted_marks, MARKS)
    single = texts.join(crowded, "hash", "left_semi").mapInArrow(_single_windows, "hash long, content long, at int, window binary")
    # Written down, so that a window of very many stretches is joined by several tasks.
    twice = staged(single.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window"), "repeated-windows")
    places = single.join(twice, "window", "left_semi").groupBy("hash", "content").agg(F.collect_list("at").alias("places"))
    marks = marks.union(places.mapInArrow(_window_runs, MARKS))
    copied = contents.where("copies > 1").select("hash", "content", F.array(F.struct(F.lit(0).alias("a"), F.col("place.n").alias("b"))).alias("runs"))
    marked = met.join(marks.where(F.size("runs") > 0).union(copied), ["hash", "content"])
    spans = F.transform("runs", lambda r: F.struct((F.col("start") + r["a"]).alias("a"), (F.col("start") + r["b"]).alias("b")))
    return marked.select("id", "t", spans.alias("spans")).groupBy("id", "t").agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"))


def merged(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """The byte spans that repeated windows cover, from spans of their starts."""
    found: list[dict[str, int]] = []
    for s in sorted(spans, key=lambda s: s["a"]):
        if found and s["a"] <= found[-1]["b"]:
            found[-1]["b"] = max(found[-1]["b"], s["b"] + WINDOW - 1)
        else:
            found.append({"a": s["a"], "b": s["b"] + WINDOW - 1})
    return found


def without(text: bytes, removed: list[dict[str, int]]) -> bytes:
    edges = [0, *(x for s in removed for x in (s["a"], s["b"])), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


KEPT = "doc_id long, n_bytes long, removed array<struct<a:long,b:long>>, kept binary"


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, the ``removed`` byte spans and the ``kept`` bytes of each row.

    Repeats are judged on the texts as given, within a text too.  A null text is
    empty; texts shorter than a window are kept whole.  Repeated rows are copies
    and lose all their windows, as do other copies.  Rows with null ids take part.
    """
    keyed = id_and_bytes(docs, id_col, text_col).withColumn("key", row_key()).select("doc_id", "key.*", "text")
    spans = repeated_spans(keyed.select("id", "t", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        for part in slices(batches):
            sizes, removed, kept = [], [], []
            for text, found in zip(*(c.to_pylist() for c in part.columns[1:]), strict=True):
                sizes.append(len(text))
                removed.append(merged(found or []))
                kept.append(without(text, removed[-1]))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    return keyed.join(spans, ["id", "t"], "left").select("doc_id", "text", "spans").mapInArrow(run, KEPT)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the removal of repeated passages takes from all documents."""
    found = remove_repeats(read(spark, sf_dir, "documents"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def whole_characters(text: bytes, span: dict[str, int]) -> dict[str, int]:
    """``span`` with the rest of the characters that its edges split."""
    a, b = span["a"], span["b"]
    inside = [0x80 <= byte < 0xC0 for byte in text[b : b + 3]]  # of a character that began before
    b += [*inside, False].index(False)
    while a > max(0, span["a"] - 3) and 0x80 <= text[a] < 0xC0:
        a -= 1
    return {"a": a, "b": b}


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts that have repeats, without them; null for the others."""
    cut = []
    for part in slices([pa.RecordBatch.from_arrays([texts, spans], ["text", "spans"])]):
        kept = []
        for text, found in zip(part.column(0), part.column(1), strict=True):
            text, found = text.as_py(), found.as_py()
            kept.append(None if found is None else without(text, [whole_characters(text, s) for s in merged(found)]))
        cut.append(pa.array(kept, pa.binary()))
    return pa.concat_arrays(cut) if cut else pa.array([], pa.binary())


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeats cut from their texts, each row once whatever its
    id; what a cut leaves of a split character goes too.  Rows without repeats
    stay as they are."""
    keyed = id_and_bytes(docs).select(row_key().alias("key"), "text").select("key.*", "text")
    spans = repeated_spans(keyed).select(F.struct("id", "t").alias("__key"), F.col("spans").alias("__spans"))
    found = F.col("__spans").isNotNull()
    cut = F.arrow_udf(_cut, "binary")(F.when(found, F.col("text").cast("binary")), F.col("__spans")).cast("string")
    joined = docs.join(spans, row_key() == F.col("__key"), "left").withColumn("text", F.coalesce(cut, "text"))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(found, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return joined.select(*map(named, docs.columns))
