"""SentencePiece BPE encoding and decoding without the library's merge queue.

Merging the best pair first has a local test: a sequence of pieces is the
encoding exactly if every two neighbours, joined and merged again from single
characters, come apart into the same two pieces.  So the encoder walks the text
with the longest piece at each position, falls back to shorter pieces while the
new neighbour pair fails that test, and steps back one piece when none is left,
marking the position in a bitfield so that it is never tried again.

Texts are cut where no piece of the vocabulary spans the two characters, which
no merge can cross; the short runs between the cuts are cached.  Most cuts are
between alphabets, or letters and other signs, and found by one expression.
"""

from __future__ import annotations

import operator
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenferry.llm.rows import id_and_bytes, named, read, slices

SPACE = "▁"
#: Entries of each cache, about 150 bytes each; every Python worker has its own.
CACHED_RUNS = 150_000
MODEL_FILE = "piece_bpe_32k.model"


class PieceCodec:
    """Encoder and decoder of one BPE model with byte fallback, an identity
    normaliser and a space put before the text."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.piece_id = {model.id_to_piece(i): i for i in ids if i not in special}
        scores = sorted({model.get_score(i) for i in self.piece_id.values()}, reverse=True)
        order = {score: k for k, score in enumerate(scores)}
        self.rank = {p: order[model.get_score(i)] for p, i in self.piece_id.items()}
        self.joined = {p[i : i + 2] for p in self.piece_id for i in range(len(p) - 1)}
        alphabets = _alphabets(self.joined)
        self.letters = set().union(*alphabets)
        kinds = [f"[{re.escape(''.join(sorted(a)))}]+" for a in alphabets]
        others = re.escape("".join(sorted(self.letters | {SPACE})))
        #: Words with the spaces before them, each of one alphabet.
        self.split = re.compile(f"{SPACE}*(?:{'|'.join([*kinds, f'[^{others}]+'])})|{SPACE}+").findall
        self.trie = ahocorasick.Automaton()
        for piece in self.piece_id:
            self.trie.add_word(piece, piece)
        #: The longest piece that each beginning of a piece begins with; for a whole
        #: piece also the next shorter one.
        self.first: dict[str, str] = {}
        self.shorter: dict[str, str] = {}
        for piece in self.piece_id:
            found = ""
            for i in range(1, len(piece) + 1):
                start = piece[:i]
                if start in self.piece_id:
                    self.shorter[start], found = found, start
                self.first[start] = found
        #: Ids as 32-bit integers, of pieces and of bytes.
        self.packed = {p: np.int32(i).tobytes() for p, i in self.piece_id.items()}
        self.packed_bytes = [np.int32(i).tobytes() for i in self.byte_ids]
        texts = [b"" if i in special else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        texts[model.unk_id()] = " ⁇ ".encode()
        at_start = [t.removeprefix(b" ") for t in texts]
        for b, i in enumerate(self.byte_ids):
            texts[i] = at_start[i] = bytes((b,))
        #: What each id stands for, then the same for ids at the start of a text,
        #: where the space that encoding put first is taken away.
        self.texts = pa.array(texts + at_start, pa.binary())
        self.compatible: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}
        self.runs: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Plain merging from single characters: best rank first, then leftmost."""
        parts, rank, none = list(text), self.rank, len(self.rank)
        ranks = [rank.get(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            parts[i] += parts.pop(i + 1)
            ranks.pop(i)
            if i:
                ranks[i - 1] = rank.get(parts[i - 1] + parts[i], none)
            if i < len(ranks):
                ranks[i] = rank.get(parts[i] + parts[i + 1], none)
        return parts

    def fits(self, left: str, right: str) -> bool:
        found = self.compatible.get((left, right))
        if found is None:
            if len(self.compatible) > CACHED_RUNS:
                self.compatible.clear()
            found = self.compatible[left, right] = self.merged(left + right) == [left, right]
        return found

    def first_piece(self, rest: str) -> str:
        return self.first[rest[: self.trie.longest_prefix(rest)]]

    def encode_run(self, run: str) -> list[str]:
        """Pieces of a run whose characters are all in the vocabulary."""
        shorter, compatible, end = self.shorter, self.compatible, len(run)
        open_at = (1 << (end + 1)) - 1
        out: list[str] = []
        at, last, piece = 0, "", self.first_piece(run)
        while at < end:
            while piece:
                stop = at + len(piece)
                if open_at >> stop & 1 and (not last or (compatible.get((last, piece)) or self.fits(last, piece))):
                    out.append(piece)
                    at, last = stop, piece
                    piece = self.first_piece(run[at:]) if at < end else ""
                    break
                piece = shorter[piece]
            else:
                open_at &= ~(1 << at)
                piece = shorter[out.pop()]
                at -= len(last)
                last = out[-1] if out else ""
        return out

    def encode_word(self, word: str) -> bytes:
        """Ids, as 32-bit integers, of a word with the spaces before it."""
        if len(word) <= 32 and word[-1] in self.letters and not word.startswith(SPACE * 2):
            return b"".join(map(self.packed.__getitem__, self.encode_run(word)))
        whole = list(map(self.joined.__contains__, map(operator.add, word, word[1:])))
        cuts = [0, *([i for i, inside in enumerate(whole, 1) if not inside] if False in whole else ()), len(word)]
        ids = []
        for a, b in zip(cuts, cuts[1:], strict=False):
            run = word[a:b]
            found = self.runs.get(run)
            if found is None:
                if len(self.runs) > CACHED_RUNS:
                    self.runs.clear()
                if run in self.packed:
                    found = self.packed[run]
                elif len(run) == 1:
                    found = b"".join([self.packed_bytes[x] for x in run.encode()])
                else:
                    own = self.encode_run(run) if run.strip(SPACE) else self.encode_spaces(len(run))
                    found = b"".join(map(self.packed.__getitem__, own))
                self.runs[run] = found
            ids.append(found)
        return b"".join(ids)

    def encode_spaces(self, count: int) -> list[str]:
        """A run of spaces: its pieces share one score, so the leftmost grows
        to the longest piece before the next begins."""
        out = []
        while count:
            size = 1
            while size < count and SPACE * (size + 1) in self.piece_id:
                size += 1
            out.append(SPACE * size)
            count -= size
        return out

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        words, known = self.split(SPACE + text.replace(" ", SPACE)), self.words
        found = list(map(known.get, words))
        if None in found:
            for i, word in enumerate(words):
                if found[i] is None:
                    found[i] = known.get(word) or self.encode_word(word)
                    if len(word) <= 64:
                        if len(known) > CACHED_RUNS:
                            known.clear()
                        known[word] = found[i]
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.decode_lists(ids, np.array([0, len(ids)]))[0].as_py()

    def decode_lists(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Texts of lists of ids: list ``k`` is ``ids[ends[k]:ends[k + 1]]``.  What the
        ids stand for is put together as bytes, so byte pieces join to characters."""
        ids, ends = ids[ends[0] : ends[-1]].astype(np.int64), ends - ends[0]
        ids[ends[:-1][ends[:-1] < ends[1:]]] += len(self.texts) // 2
        parts = self.texts.take(pa.array(ids))
        _, starts, data = parts.buffers()
        at = np.frombuffer(starts, np.int32, len(ids) + 1)[ends]
        texts = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(at), data])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # byte pieces that form no character
            return pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.string())


def _alphabets(joined: set[str]) -> list[set[str]]:
    """Large groups of characters that pieces join, also by way of others; no piece
    joins two groups."""
    groups: dict[str, set[str]] = {}
    for a, b in joined:
        if SPACE not in (a, b) and groups.setdefault(a, {a}) is not groups.setdefault(b, {b}):
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return list({id(g): g for g in groups.values() if len(g) > 20}.values())


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids array<int>``, one row per input row.

    A null or empty text has no ids.  Rows are independent, so repeated rows and
    null ids pass through, and an empty table gives an empty table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(model_file).encode
        for part in slices(batches):
            ids = [encode(t.decode()) for t in part.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = pa.array(np.concatenate([np.empty(0, np.int32), *ids]))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "ids"])

    return id_and_bytes(docs, id_col, text_col).mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``doc_id``, ``ids`` and the decoded ``text``; null ids decode to an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec(model_file).decode_lists
        for part in slices(batches):
            lists = part.column(1)
            flat, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            yield pa.RecordBatch.from_arrays([part.column(0), lists, decode(flat, ends)], ["doc_id", "ids", "text"])

    rows = encoded.select(
        named(id_col).cast("long").alias("doc_id"), F.coalesce(named(ids_col), F.array().cast("array<int>")).alias("ids")
    )
    return rows.mapInArrow(run, "doc_id long, ids array<int>, text string")


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; digests show the ids and the text."""
    return round_trip_digests(read(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def round_trip_digests(docs: DataFrame, model_file: str) -> DataFrame:
    decoded = decode_documents(encode_documents(docs, model_file), model_file)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
