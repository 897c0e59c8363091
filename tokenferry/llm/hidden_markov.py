"""Language-model scores from a hidden Markov model.

The model walks through latent states and emits one symbol per token.  The most
frequent tokens are symbols of their own; every other token belongs to a class,
by the last bytes it is spelt with, and its share of the class comes from exact
corpus counts.  So the state tables have a fixed size for any vocabulary, while
each word still has its own probability.

Baum-Welch runs over all training texts: tasks add up the expected counts of
their rows, Spark sums them, and the driver only divides the sums.  Counts of
frequent tokens, whose number is bounded, are sent to every task; rare tokens
meet their counts in a join, where no key is hot.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenferry.llm.rows import id_and_bytes, read, slices, staged

STATES = 8
ROUNDS = 6
#: Tokens with a symbol of their own, tokens whose counts every task gets, and classes of the others.
OWN_SYMBOLS, FREQUENT, CLASSES = 2000, 300_000, 512
#: Training runs over stretches of this many tokens, so many side by side.
STRETCH, SIDE_BY_SIDE = 512, 512
#: Tokens that a task holds as symbols at once.
HELD_TOKENS = 1 << 22
END = b""


def word_class(token: bytes) -> int:
    return zlib.crc32(token[-2:]) % CLASSES


def is_held_out(doc_id: Column) -> Column:
    """A seventh of the documents, by a checksum of their id; null ids train."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def token_counts(texts: DataFrame) -> DataFrame:
    """``token`` and ``c``, its count in ``texts(doc_id, text)``; each text is closed by an end token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for part in slices(batches):
            for text in part.column(1).to_pylist():
                counts.update(text.lower().split())
            counts[END] += part.num_rows
            if len(counts) > FREQUENT:
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["token", "c"])
                counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["token", "c"])

    return texts.mapInArrow(run, "token binary, c long").groupBy("token").agg(F.sum("c").alias("c"))


@dataclass(frozen=True)
class Vocabulary:
    total: int  # tokens
    distinct: int
    own_from: int  # tokens counted at least so often have their own symbol
    frequent: dict[bytes, int]
    symbols: dict[bytes, int]
    class_share: np.ndarray  # log10 of one over each class's tokens and distinct tokens

    def base(self, count: np.ndarray) -> np.ndarray:
        return np.log10((count + 1) / (self.total + self.distinct + 1))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """What every task needs to know of the counts; its size is bounded."""
    histogram = sorted(((r.c, r.n) for r in counts.groupBy("c").agg(F.count("*").alias("n")).collect()), reverse=True)

    def threshold(most: int) -> int:
        lowest, held = 1 << 62, 0
        for c, n in histogram:
            held += n
            if held > most:
                break
            lowest = c
        return lowest

    own_from = threshold(OWN_SYMBOLS)
    frequent = {bytes(r.token): r.c for r in counts.where(F.col("c") >= threshold(FREQUENT)).collect()}
    own = sorted(t for t, c in frequent.items() if c >= own_from)
    shares = np.ones(CLASSES)
    part = (F.crc32(F.expr("substring(token, -2, 2)")) % CLASSES).alias("part")
    for r in counts.where(F.col("c") < own_from).groupBy(part).agg(F.sum(F.col("c") + 1).alias("n")).collect():
        shares[r.part] += r.n
    return Vocabulary(sum(c * n for c, n in histogram), sum(n for _, n in histogram), own_from, frequent, {t: i for i, t in enumerate(own)}, -np.log10(shares))


ENCODED = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, inside double, symbols binary, rare array<binary>"


def encode_texts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Texts as symbols, with the scores of their frequent tokens added up and
    their rare tokens listed.  ``inside`` is a token's share of its class."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        n_own = len(v.symbols)
        at = {token: i for i, token in enumerate(v.frequent)}.get
        counts = np.fromiter(v.frequent.values(), np.float64, len(v.frequent))
        parts = np.fromiter(map(word_class, v.frequent), np.int64, len(v.frequent))
        own = np.fromiter((v.symbols.get(token, -1) for token in v.frequent), np.int64, len(v.frequent))
        symbol_of = np.where(own < 0, n_own + parts, own)
        base_of, inside_of = v.base(counts), np.where(own < 0, np.log10(counts + 1) + v.class_share[parts], 0.0)
        row = TaskContext.get().partitionId() << 40
        names, types = [c.split()[0] for c in ENCODED.split(", ")], [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.list_(pa.binary())]
        for part in slices(batches):
            out = []
            for doc_id, text, held_out in zip(*(c.to_pylist() for c in part.columns), strict=True):
                tokens = text.lower().split()
                tokens.append(END)
                found = np.fromiter(map(at, tokens, repeat(-1)), np.int64, len(tokens))
                missed = np.flatnonzero(found < 0)
                rare = [tokens[i] for i in missed.tolist()]
                symbols = np.empty(len(tokens), np.uint16)
                frequent = found[found >= 0]
                symbols[found >= 0] = symbol_of[frequent]
                symbols[missed] = [n_own + word_class(t) for t in rare]
                out.append((row, doc_id, held_out, len(tokens), len(frequent), base_of[frequent].sum(), inside_of[frequent].sum(), symbols.tobytes(), rare))
                row += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    return texts.mapInArrow(run, ENCODED)


@dataclass(frozen=True)
class Model:
    start: np.ndarray  # by state
    step: np.ndarray  # from state, to state
    emit: np.ndarray  # symbol, state


def first_model(n_symbols: int) -> Model:
    """States that tend to stay, told apart by chance."""
    rng = np.random.default_rng(7)
    emit = rng.gamma(1.0, size=(n_symbols, STATES))
    step = np.full((STATES, STATES), 0.05 / (STATES - 1)) + np.eye(STATES) * (0.95 - 0.05 / (STATES - 1))
    return Model(np.full(STATES, 1 / STATES), step, emit / emit.sum(axis=0))


def in_step(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The symbols that texts hold at each step.  Texts come longest first, so
    those still going are the first."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begins, flat = np.cumsum(lengths) - lengths, np.concatenate(texts)
    running = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left").tolist()
    return [flat[begins[:n] + t] for t, n in enumerate(running)]


def crossings(model: Model, stretches: list[np.ndarray], first: np.ndarray) -> np.ndarray:
    """For each stretch how it leads from every state before it to every state at
    its end, up to a factor; a text's first stretch leads from its own first state."""
    step, emit = model.step.astype(np.float32), (model.emit / model.emit.max(axis=1, keepdims=True)).astype(np.float32)
    now = np.where(first[:, None, None], np.eye(STATES, dtype=np.float32), step)
    for t, symbols in enumerate(in_step(stretches)):
        going = now[: len(symbols)]
        if t:
            going[:] = (going.reshape(-1, STATES) @ step).reshape(going.shape)
        going *= emit[symbols][:, None]
        if t % 4 == 3:  # often enough for single precision
            going /= going.max(axis=(1, 2), keepdims=True)
    return now / now.max(axis=(1, 2), keepdims=True)


def stretch_counts(model: Model, stretches: list[np.ndarray], first: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Expected starts, steps and emissions over stretches of texts, in one flat
    array, by the scaled forward and backward recursions over all of them at
    once.  ``before`` has the states at the end of the stretch before, and
    ``after`` how likely each last state makes what follows."""
    start, step, emit = (x.astype(np.float32) for x in (model.start, model.step, model.emit))
    symbols, seen, forward = in_step(stretches), [], []
    now, last = np.where(first[:, None], start, before @ step), np.empty_like(before)
    for t, found in enumerate(symbols):
        seen.append(emit[found])
        now = (now[: len(found)] @ step if t else now) * seen[t]
        scale = now.sum(axis=1, keepdims=True)
        seen[t] /= scale
        now /= scale
        forward.append(now)
        last[: len(found)] = now
    steps, later = np.zeros((STATES, STATES)), after / (last * after).sum(axis=1, keepdims=True)
    for t in range(len(symbols) - 1, -1, -1):
        n = len(symbols[t])
        ahead = later[:n] * seen[t]
        steps += (forward[t - 1][:n] if t else before).T @ ahead
        forward[t] = forward[t] * later[:n]
        later[:n] = ahead @ step.T
    weight, every = np.concatenate(forward).T.astype(np.float64, order="C"), np.concatenate(symbols)
    emitted = np.stack([np.bincount(every, w, len(emit)) for w in weight], axis=1)
    return np.concatenate([forward[0][first].sum(axis=0), (steps * model.step).ravel(), emitted.ravel()])


def expected_counts(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Expected starts, steps and emissions over whole texts.  Long texts are cut
    into stretches that run side by side; what each one leads to is known first,
    so every stretch begins and ends with the states that the whole text gives it."""
    texts = sorted(texts, key=len, reverse=True)
    many = np.array([-(-len(x) // STRETCH) for x in texts])
    at = np.cumsum(many) - many
    cut = [x[i : i + STRETCH] for x in texts for i in range(0, len(x), STRETCH)]
    first = np.zeros(len(cut), bool)
    first[at] = True
    before, after = np.zeros((len(cut), STATES), np.float32), np.ones((len(cut), STATES), np.float32)
    order = np.argsort([-len(x) for x in cut], kind="stable")
    joined = order[order < many[many > 1].sum()]
    leads = np.empty((len(joined), STATES, STATES), np.float32)
    for i in range(0, len(joined), SIDE_BY_SIDE):
        some = joined[i : i + SIDE_BY_SIDE]
        leads[some] = crossings(model, [cut[j] for j in some], first[some])
    state = np.tile(model.start.astype(np.float32), (len(texts), 1))
    for k in range(1, many[0]):
        here = at[: np.count_nonzero(many > k)] + k
        state = np.einsum("ns,nst->nt", state[: len(here)], leads[here - 1])
        state /= state.sum(axis=1, keepdims=True)
        before[here] = state
    for k in range(many[0] - 1, 0, -1):
        here = at[: np.count_nonzero(many > k)] + k
        later = np.einsum("nst,nt->ns", leads[here], after[here])
        after[here - 1] = later / later.sum(axis=1, keepdims=True)
    parts = (order[i : i + SIDE_BY_SIDE] for i in range(0, len(order), SIDE_BY_SIDE))
    return sum(stretch_counts(model, [cut[j] for j in some], first[some], before[some], after[some]) for some in parts)


def train(encoded: DataFrame, n_symbols: int, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over every row of ``encoded(symbols)``."""
    model = first_model(n_symbols)
    for _ in range(rounds):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for part in slices(batches, SIDE_BY_SIDE):
                total = total + expected_counts(shared.value, [np.frombuffer(s, np.uint16) for s in part.column(0).to_pylist()])
            if isinstance(total, np.ndarray):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "n"])

        sums = np.zeros(STATES + STATES**2 + n_symbols * STATES)
        for r in encoded.select("symbols").mapInArrow(run, "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).collect():
            sums[r.at] = r.n
        shared.unpersist()
        start, step, emit = np.split(sums + 0.01, [STATES, STATES + STATES**2])
        step, emit = step.reshape(STATES, STATES), emit.reshape(n_symbols, STATES)
        model = Model(start / start.sum(), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def likelihoods(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """log10 of the exact probability of each whole symbol sequence, by the
    scaled forward recursion over all of them at once."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    lengths = np.array([len(texts[i]) for i in order])
    starts = np.cumsum(lengths) - lengths
    flat = np.concatenate([texts[i] for i in order])
    running = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # rows still going at each step
    now, total = np.tile(model.start, (len(texts), 1)), np.zeros(len(texts))
    for t, n in enumerate(running.tolist()):
        now = (now[:n] @ model.step if t else now[:n]) * model.emit[flat[starts[:n] + t]]
        scale = now.sum(axis=1)
        total[:n] += np.log10(scale)
        now /= scale[:, None]
    out = np.empty(len(texts))
    out[order] = total
    return out


def score_symbols(encoded: DataFrame, model: Model) -> DataFrame:
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[int] = []
        texts: list[np.ndarray] = []
        held = 0

        def scored() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(likelihoods(shared.value, texts))], ["row", "path"])

        for part in slices(batches):
            rows += part.column(0).to_pylist()
            new = [np.frombuffer(s, np.uint16) for s in part.column(1).to_pylist()]
            texts += new
            held += sum(map(len, new))
            if held > HELD_TOKENS:
                yield scored()
                rows, texts, held = [], [], 0
        if rows:
            yield scored()

    return encoded.select("row", "symbols").mapInArrow(run, "row long, path double")


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row with a model of the rows that are not held out.

    ``base_score`` is the smoothed unigram score, ``score`` the model's; both
    are log10 probabilities of the whole text with its end.  A null or empty
    text is its end alone.  Repeated rows are scored each.  If no row trains,
    the model knows no token and all scores follow from smoothing.
    """
    texts = id_and_bytes(docs, id_col, text_col).withColumn("held_out", is_held_out(F.col("doc_id")))
    counts = staged(token_counts(texts.where("not held_out").select("doc_id", "text")), "token-counts")
    v = vocabulary(counts)
    encoded = staged(encode_texts(texts, v), "encoded-texts")
    model = train(encoded.where("not held_out"), len(v.symbols) + CLASSES)
    rare = encoded.select("row", F.explode("rare").alias("token")).groupBy("row", "token").agg(F.count("*").alias("n"))
    shares = F.array(*map(F.lit, v.class_share.tolist()))
    part = (F.crc32(F.expr("substring(token, -2, 2)")) % CLASSES).cast("int")
    c = F.coalesce("c", F.lit(0))
    found = rare.join(counts, "token", "left").groupBy("row").agg(
        F.sum(F.when(c > 0, F.col("n")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("n") * F.log10(c + 1)).alias("rare_counts"),
        F.sum("n").alias("n_rare"),
        F.sum(F.col("n") * F.element_at(shares, part + 1)).alias("rare_shares"),
    )
    every = float(np.log10(v.total + v.distinct + 1))
    scored = encoded.drop("symbols", "rare").join(score_symbols(encoded, model), "row").join(found, "row", "left").na.fill(0)
    return scored.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("rare_known")).alias("n_known"), F.lit(v.total).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("rare_counts") - F.col("n_rare") * every).alias("base_score"),
        (F.col("path") + F.col("inside") + F.col("rare_counts") + F.col("rare_shares")).alias("score"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_texts(read(spark, sf_dir, "documents"))
