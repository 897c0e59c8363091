"""Quality classifier by co-training a content view and a page view.

One classifier sees the words and symbols of a text, the other the page's
metadata and layout.  Both start from labelled documents; in every round each
labels all other documents, and the other one learns from those it is sure of.
Both are calibrated on labelled documents kept aside, and their log odds are
added up to score all documents.

A view is fitted to at most ``LABELLED`` documents with a label and ``TAUGHT``
that the other view labelled, drawn by chance from all it is sure of.  What the
views see of a text is written once and serves every round and the scores.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenferry.llm.rows import named, read, slices, staged

LABELLED, TAUGHT = 12_000, 4_000
ROUNDS = 3
#: How sure a view must be of a document to label it for the other one.
SURE = 0.97
#: How far, in standard deviations, a feature's share of bad documents must lie
#: from what chance gives it, for the feature to count.
BEYOND_CHANCE = 3.5
#: Documents whose probability of being good is below this are rejected.
ACCEPT = 0.5

_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_SYMBOLS = bytes(32 if b > 127 or chr(b).isalnum() else b for b in range(256))

#: Bytes of a word's beginning that may be its stem.
STEMS = (5, 6, 7)
#: Features are known by their hash, below this.
HASHES = 1 << 20
Features = np.ndarray


def hashed(features: Iterable[bytes]) -> Features:
    return np.array([zlib.crc32(f) % HASHES for f in features], np.int32)


def content_features(text: bytes) -> Features:
    """Distinct words and runs of symbols, beginnings that several of the words
    share, and how much of the text says the word before it again.  A shared
    beginning finds words of one stem whose single forms are too rare to learn."""
    words, said = set(text.translate(_WORDS).split()), text.split()
    shared = Counter(w[:n] for w in words for n in STEMS if len(w) > n)
    stems = {b"%b*%d" % (stem, many) for stem, n in shared.items() if n > 1 for many in (2, 3) if n >= many}
    again = 4 * sum(map(eq, said, said[1:])) // (len(said) + 1)
    return hashed(words | stems | {b"again *%d" % i for i in range(1, again + 1)} | set(text.translate(_SYMBOLS).split()))


def page_features(text: bytes, lang: str | None, source: str | None) -> Features:
    """Language, source, and measures of the layout on coarse scales."""
    words = text.split()
    n = len(text) + 1
    symbols = text.translate(None, bytes(b for b in range(256) if b > 127 or b <= 32 or chr(b).isalnum()))
    measures = {
        "length": np.log2(n),
        "lines": np.log2(1 + text.count(b"\n")),
        "line length": np.log2(n / (1 + text.count(b"\n"))),
        "word length": n / (len(words) + 1),
        "symbols": 40 * len(symbols) / n,
        "repeats": 10 * len(set(words)) / (len(words) + 1),
        "repeats by length": 100 * (1 - len(set(words)) / (len(words) + 1)) // np.log2(len(words) + 2),
    }
    return hashed([f"lang {lang}".encode(), f"source {source}".encode(), *(f"{k} {int(v)}".encode() for k, v in measures.items())])


@dataclass(frozen=True)
class View:
    """A logistic classifier over feature sets, and its calibration."""

    weights: np.ndarray  # by hash
    bias: float
    scale: float = 1.0
    shift: float = 0.0

    def logit(self, features: Features) -> float:
        return self.shift + self.scale * (self.bias + float(self.weights[features].sum()))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: list[Features], good: np.ndarray, flaws: bool = False, steps: int = 150) -> View:
    """Logistic regression over the features that tell good from bad, by
    gradient steps scaled per feature (Adam).  With ``flaws`` only signs of bad
    documents count, so that much harmless text can't outweigh a few bad words."""
    column, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(f) for f in rows])
    seen, bad = np.bincount(column, minlength=HASHES), np.bincount(column, 1 - good[row], HASHES)
    share = 1 - good.mean()
    excess = bad - seen * share
    telling = (excess if flaws else np.abs(excess)) >= BEYOND_CHANCE * np.sqrt(seen * share * (1 - share) + 1)
    at = np.flatnonzero(telling)
    kept = telling[column]
    row, column = row[kept], np.searchsorted(at, column[kept])
    w, m, v = np.zeros(len(at) + 1), np.zeros(len(at) + 1), np.zeros(len(at) + 1)
    for step in range(1, steps + 1):
        miss = sigmoid(np.bincount(row, w[column], len(rows)) + w[-1]) - good
        slope = np.append(np.bincount(column, miss[row], len(at)), miss.sum()) + 0.1 * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    weights = np.zeros(HASHES, np.float32)
    weights[at] = w[:-1]
    return View(weights, float(w[-1]))


def calibrated(view: View, rows: list[Features], good: np.ndarray) -> View:
    """Scale and shift of the log odds that fit documents kept aside."""
    x = np.array([view.logit(f) for f in rows])
    a, b = 1.0, 0.0
    for _ in range(50):
        p = sigmoid(a * x + b)
        h = p * (1 - p) + 1e-6
        slope = np.array([((p - good) * x).sum() + 0.01 * (a - 1), (p - good).sum() + 0.01 * b])
        curve = np.array([[(h * x * x).sum() + 0.01, (h * x).sum()], [(h * x).sum(), h.sum() + 0.01]])
        a, b = np.array([a, b]) - np.clip(np.linalg.solve(curve, slope), -1, 1)
    return View(view.weights, view.bias, max(float(a), 0.0), float(b))


Views = tuple[View, View]
#: For either view, documents that the other one labelled, as it sees them.
Taught = tuple[list[tuple[Features, float]], list[tuple[Features, float]]]


def co_train(labelled: list[tuple[Features, Features]], good: np.ndarray, teach: Callable[[Views], Taught], rounds: int = ROUNDS) -> tuple[View, View, float]:
    """Both views, calibrated, and the log odds of a document being good at all."""
    aside = np.arange(len(good)) % 5 == 0
    learn, test = np.flatnonzero(~aside), np.flatnonzero(aside)

    def view(k: int, taught: list[tuple[Features, float]]) -> View:
        rows = [labelled[i][k] for i in learn] + [features for features, _ in taught]
        found = fit(rows, np.concatenate([good[learn], [label for _, label in taught]]), flaws=k == 0)
        return calibrated(found, [labelled[i][k] for i in test], good[test])

    views = view(0, []), view(1, [])
    for _ in range(rounds):
        content, page = teach(views)
        views = view(0, content), view(1, page)
    share = np.clip(good.mean(), 0.01, 0.99)
    return *views, float(np.log(share / (1 - share)))


def _inputs(docs: DataFrame, text_col: str = "text") -> dict[str, Column]:
    """What both views read; metadata columns a table lacks are null."""
    lang, source = (named(c).cast("string") if c in docs.columns else F.lit(None).cast("string") for c in ("lang", "source"))
    return {"text": F.coalesce(named(text_col).cast("binary"), F.lit(b"")), "lang": lang, "source": source}


def _columns(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and what both views read."""
    return docs.select(named(id_col).cast("long").alias("doc_id"), *(c.alias(name) for name, c in _inputs(docs, text_col).items()))


FEATURES = "row long, doc_id long, content binary, page binary"


def to_bytes(features: Features) -> bytes:
    """Sorted, and all first bytes before all second ones: half the size once compressed."""
    return np.sort(features).view(np.uint8).reshape(-1, 4).T.tobytes()


def from_bytes(data: bytes) -> Features:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.int32).ravel()


def seen_features(docs: DataFrame) -> DataFrame:
    """What both views see of each row of ``_columns``, under a number of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for part in slices(batches):
            texts, langs, sources = (c.to_pylist() for c in part.columns[1:])
            content = [to_bytes(content_features(t)) for t in texts]
            page = [to_bytes(page_features(*x)) for x in zip(texts, langs, sources, strict=True)]
            rows = pa.array(range(row, row + part.num_rows), pa.int64())
            yield pa.RecordBatch.from_arrays([rows, part.column(0), pa.array(content, pa.binary()), pa.array(page, pa.binary())], ["row", "doc_id", "content", "page"])
            row += part.num_rows

    return staged(docs.mapInArrow(run, FEATURES), "quality-features")


def sure_labels(seen: DataFrame, views: Views) -> DataFrame:
    """``row``, ``learner`` (the other view) and ``good`` of every row that a view is sure of."""
    shared = seen.sparkSession.sparkContext.broadcast(views)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for k in (0, 1):
                good = sigmoid(np.array([shared.value[k].logit(f) for f in map(from_bytes, part.column(1 + k).to_pylist())]))
                sure = np.maximum(good, 1 - good) >= SURE
                rows = part.column(0).filter(pa.array(sure))
                yield pa.RecordBatch.from_arrays([rows, pa.array(np.full(len(rows), 1 - k, np.int32)), pa.array(good[sure] > 0.5)], ["row", "learner", "good"])

    return seen.select("row", "content", "page").mapInArrow(run, "row long, learner int, good boolean")


def train_on(seen: DataFrame, labels: DataFrame) -> tuple[View, View, float] | None:
    """Views of ``seen_features``, from a bounded sample of ``labels(doc_id, good)``
    and from all other rows; None if the labels don't show both kinds of documents.
    Of rows that share a labelled id, one is learnt from."""
    known = labels.select("doc_id", "good").dropna().dropDuplicates(["doc_id"])
    # Never more than LABELLED or TAUGHT short rows, so they fit every task.
    chosen = F.broadcast(staged(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED), "labelled-sample"))
    one_each = seen.join(chosen, "doc_id").groupBy("doc_id", "good").agg(F.min("row").alias("row"))
    found = seen.join(F.broadcast(one_each.select("row", "good")), "row").select("doc_id", "good", "content", "page").collect()
    found.sort(key=lambda r: r.doc_id)
    good = np.array([r.good for r in found], np.float64)
    if not len(good) or not 0 < good.mean() < 1:
        return None
    others = seen.join(chosen, "doc_id", "left_anti")

    def teach(views: Views) -> Taught:
        sure = staged(sure_labels(others, views), "sure-labels")
        drawn = [sure.where(F.col("learner") == k).orderBy(F.xxhash64("row"), "row").limit(TAUGHT) for k in (0, 1)]
        learnt = F.when(F.col("learner") == 0, F.col("content")).otherwise(F.col("page")).alias("features")
        rows = sorted(seen.join(F.broadcast(drawn[0].union(drawn[1])), "row").select("row", "learner", "good", learnt).collect())
        content, page = ([(from_bytes(r.features), float(r.good)) for r in rows if r.learner == k] for k in (0, 1))
        return content, page

    return co_train([(from_bytes(r.content), from_bytes(r.page)) for r in found], good, teach)


def log_odds(trained: tuple[View, View, float], contents: Iterable[Features], pages: Iterable[Features]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By either view and by both."""
    content, page, prior = trained
    a, b = np.array([content.logit(f) for f in contents]), np.array([page.logit(f) for f in pages])
    return a, b, a + b - prior


SCORES = "doc_id long, content_score double, page_score double, score double, accepted boolean"


def classify(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row the probability that it is good, by either view and by
    both, and whether it is accepted.

    ``labels`` has ``doc_id`` and a boolean ``good``.  Null and empty texts are
    scored by what is left of them, null metadata is a value of its own, and
    repeated rows and null ids are scored each.  Without labels of both kinds
    nothing can be told apart: scores are null and every row is accepted.
    """
    seen = seen_features(_columns(docs, id_col, text_col))
    trained = train_on(seen, labels)
    if trained is None:
        none = F.lit(None).cast("double")
        return seen.select("doc_id", none.alias("content_score"), none.alias("page_score"), none.alias("score"), F.lit(True).alias("accepted"))
    shared = docs.sparkSession.sparkContext.broadcast(trained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            content, page, score = map(sigmoid, log_odds(shared.value, *(map(from_bytes, c.to_pylist()) for c in part.columns[1:])))
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, (content, page, score, score >= ACCEPT))], [c.split()[0] for c in SCORES.split(", ")])

    return seen.select("doc_id", "content", "page").mapInArrow(run, SCORES)


def good_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labelled documents; good ones have quality and are not toxic."""
    return read(spark, sf_dir, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all documents."""
    return classify(read(spark, sf_dir, "documents"), good_labels(spark, sf_dir))


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rejected ones; each row is judged by itself, whatever
    its id."""
    trained = train_on(seen_features(_columns(docs)), labels)
    if trained is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(trained)

    def accepted(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Array:
        found = [np.zeros(0, bool)]
        for part in slices([pa.RecordBatch.from_arrays([texts, langs, sources], ["text", "lang", "source"])]):
            rows = list(zip(*(c.to_pylist() for c in part.columns), strict=True))
            both = log_odds(shared.value, (content_features(text) for text, _, _ in rows), (page_features(*row) for row in rows))[2]
            found.append(sigmoid(both) >= ACCEPT)
        return pa.array(np.concatenate(found), pa.bool_())

    return docs.where(F.arrow_udf(accepted, "boolean")(*_inputs(docs).values()))
