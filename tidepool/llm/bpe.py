"""Byte-level BPE as a finite-state transducer, and its decoder.

The merge ranks are compiled into a transducer that reads one byte at a time and
whose states are made on demand. A token is settled once every possible
continuation agrees on it, so the look-ahead is bounded by the longest tokens.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How a text is cut before merging; no token crosses a cut.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Bytes of a long piece read between two outputs of its settled tokens.
LOOK_BACK = 1024
#: Cached states and pieces per task before the caches start afresh.
MAX_STATES = 500_000
MAX_PIECES = 300_000
#: Tokens handed to the UTF-8 decoder at a time.
DECODE_TOKENS = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (base64 token and id per line)."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


class Transducer:
    """Encodes pieces of text to token ids by lazily made states.

    A state is the bytes read that may still begin a longer token, with the last
    token of the encoding that ends at each position in them.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.prefixes = {t[:n] for t in ranks for n in range(len(t))}
        self.bytes = [bytes((b,)) for b in range(256)]
        self.spines: dict[tuple[bytes, int], list[tuple[bytes, float]]] = {}
        self.windows: dict[bytes, tuple[list[tuple[int, bytes]], int]] = {}
        self.reset()

    def reset(self) -> None:
        """Forget all states; those needed are made again."""
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.states: list[tuple[bytes, tuple]] = [(b"", (b"",))]
        self.ids = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, bytes]] = {}

    def _parts(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes ``token``; None where merging never yields it."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, float("inf")), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == float("inf"):
                return None
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def _spine(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The tokens that stand at one edge while ``token`` is built, each with the rank that ends it.

        ``side`` 1 is the right edge, 0 the left edge. Empty where merging never yields ``token``.
        """
        have = self.spines.get((token, side))
        if have is None:
            if len(token) == 1:
                have = [(token, float("inf"))]
            else:
                parts = self._parts(token)
                below = self._spine(parts[side], side) if parts and self._spine(parts[1 - side], side) else []
                have = [*((t, min(end, self.ranks[token])) for t, end in below), (token, float("inf"))] if below else []
            self.spines[token, side] = have
        return have

    def _adjacent(self, left: bytes, right: bytes) -> bool:
        """Whether merging leaves the border between the two tokens alone.

        A pair across the border merges if its rank comes before either side
        grows on; of equal ranks the one further left comes first.
        """
        after = self._spine(right, 0)
        if not left:
            return bool(after)
        for a, end_a in self._spine(left, 1):
            for b, end_b in after:
                rank = self.ranks.get(a + b)
                if rank is not None and rank < end_a and rank <= end_b:
                    return False
        return bool(after)

    def _window(self, text: bytes) -> tuple[list[tuple[int, bytes]], int]:
        """The tokens that end ``text`` with their beginnings, and where the bytes that may still grow begin."""
        ends = [(i, text[i:]) for i in range(len(text)) if text[i:] in self.ranks]
        keep = next(i for i in range(len(text) + 1) if text[i:] in self.prefixes)
        self.windows[text] = ends, keep
        return ends, keep

    def step(self, state: int, byte: int) -> tuple[int, bytes]:
        """Next state, and the last token of the encoding that ends with ``byte``."""
        tail, lasts = self.states[state]
        text = tail + self.bytes[byte]
        ends, keep = self.windows.get(text) or self._window(text)
        for begin, token in ends:
            pair = lasts[begin], token
            fits = self.pairs.get(pair)
            if fits is None:
                fits = self.pairs[pair] = self._adjacent(*pair)
            if fits:
                break
        else:
            raise ValueError(f"no token ends at byte {byte}; the ranks must hold all single bytes")
        key = text[keep:], (*lasts[keep:], token)
        at = self.ids.get(key)
        if at is None:
            at = self.ids[key] = len(self.states)
            self.states.append(key)
        made = self.steps[state << 8 | byte] = at, token
        return made

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.states) > MAX_STATES:
            self.reset()
        steps, state, last, out = self.steps, 0, [], []
        for at in range(0, len(piece), LOOK_BACK):
            for byte in piece[at : at + LOOK_BACK]:
                made = steps.get(state << 8 | byte) or self.step(state, byte)
                state = made[0]
                last.append(made[1])
            # What every position that may still be continued from has in common is settled.
            live = {len(last)} if at + LOOK_BACK >= len(piece) else {*range(len(last) - len(self.states[state][0]), len(last) + 1)}
            while len(live) > 1:
                end = max(live)
                live.remove(end)
                live.add(end - len(last[end - 1]))
            (settled,) = live
            tokens, end = [], settled
            while end:
                tokens.append(self.ranks[last[end - 1]])
                end -= len(last[end - 1])
            out += reversed(tokens)
            del last[:settled]
        return out


@contextmanager
def uncollected() -> Iterator[None]:
    """Pause Python's cycle collector: the caches have no cycles, and scanning them takes a third of the time."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


class Codec:
    """Whole texts to ids and back, for one task."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.transducer = Transducer(ranks)
        self.find = regex.compile(pattern).findall
        self.tokens = {str(rank): token for token, rank in ranks.items()}
        self.pieces: dict[str, str] = {}

    def encode(self, text: str) -> str:
        """Decimal ids of the tokens of ``text``, joined by one space."""
        found, have = self.find(text), self.pieces
        try:
            return " ".join([have[p] for p in found])
        except KeyError:
            if len(have) > MAX_PIECES:
                have.clear()
            for p in found:
                if p not in have:
                    have[p] = " ".join(map(str, self.transducer.encode(p.encode())))
            return " ".join([have[p] for p in found])

    def decode(self, ids: str) -> Iterator[str]:
        """The text of ``ids`` in chunks; a character cut by a chunk's end comes with the next one."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        names = ids.split()
        for at in range(0, len(names), DECODE_TOKENS):
            yield machine.decode(b"".join(map(self.tokens.__getitem__, names[at : at + DECODE_TOKENS])))
        yield machine.decode(b"", final=True)


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every ``text`` of ``docs``.

    Returns ``doc_id`` and ``ids`` (array of int), one row per input row; a null
    or empty text has no ids. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks, pattern)
        for batch in batches:
            with uncollected():
                ids = [list(map(int, codec.encode(t or "").split())) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``text`` of rows of ``doc_id`` and ``ids`` (null or empty: an empty text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks)
        for batch in batches:
            texts = ["".join(codec.decode(" ".join(map(str, ids or ())))) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, text string")


def round_trip(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``ids`` as by :func:`encode`, and ``decoded_sha256``, the hash of the text that the ids decode to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks, pattern)
        for batch in batches:
            ids, hashes = [], []
            for text in batch.column(1):
                with uncollected():
                    found = codec.encode(text.as_py() or "")
                    ids.append(np.array(found.split(), np.int32))
                back = hashlib.sha256()
                for chunk in codec.decode(found):
                    back.update(chunk.encode())
                hashes.append(back.hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(hashes, pa.string())], ["doc_id", "ids", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>, decoded_sha256 string")


def digests(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every ``text`` of ``docs``, decode the ids, and return hashes of both.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by one space) and ``decoded_sha256`` (of the decoded bytes), in lower-case
    hex. A null text counts as empty. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks, pattern)
        for batch in batches:
            counts, ids_hash, text_hash = [], [], []
            for text in batch.column(1):
                with uncollected():
                    ids = codec.encode(text.as_py() or "")
                counts.append(ids.count(" ") + 1 if ids else 0)
                ids_hash.append(hashlib.sha256(ids.encode()).hexdigest())
                back = hashlib.sha256()
                for chunk in codec.decode(ids):
                    back.update(chunk.encode())
                text_hash.append(back.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_hash), pa.array(text_hash)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and round-trip hashes of all ``documents`` (see :func:`digests`).

    ``tokenizer_dir`` holds the rank file; by default the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return digests(spark.read.parquet(f"{base_dir}/documents.parquet"), ranks)
