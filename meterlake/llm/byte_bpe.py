"""Byte-level BPE encoding and decoding that reproduces the merge order of the vocabulary exactly.

A text is split by a pattern, and each match is encoded alone.  Tokens are looked up in
an automaton over the bytes (as Latin-1 characters).  The encoder takes the longest token at each
place, steps back to a shorter one where two neighbours could not stand side by side after merging, and never
tries a place twice, so its time grows linearly with the text.  Whether two tokens can be neighbours depends on
them alone (their joined bytes must merge back into the same two), so that is worked out once per pair.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import chain, pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.common import Memo, forget_all_but, slices

#: How the vocabulary's authors split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file: Base64 text and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class ByteBpe:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if not all(bytes([b]) in ranks for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.reach = max(map(len, ranks))
        self.start = max(self.tokens) + 1  # stands before the first token of a piece
        self.pieces = Memo(self.encode_piece)
        self.shorter = Memo(self._longest_proper_prefix)
        self.neighbours = Memo(self._can_be_neighbours)

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.pieces.__getitem__, self.split(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Ids of one match of the pattern."""
        data = piece.encode()
        if data in self.ranks:
            return (self.ranks[data],)
        text, ranks, sizes, neighbours, reach = data.decode("latin-1"), self.ranks, self.sizes, self.neighbours, self.reach
        depth, size = self.automaton.longest_prefix, len(data)
        ids, last, closed, at = [], self.start, set(), 0
        while at < size:
            end = at + depth(text[at:at + reach])
            while data[at:end] not in ranks:  # the automaton also knows the beginnings of tokens
                end -= 1
            rank = ranks[data[at:end]]
            while end in closed or not neighbours[last << 32 | rank]:
                rank = self.shorter[rank]
                if rank is None:
                    break
                end = at + sizes[rank]
            if rank is not None:
                ids.append(rank)
                at, last = end, rank
            else:
                closed.add(at)
                at -= sizes[ids.pop()]
                last = ids[-1] if ids else self.start
        return tuple(ids)

    def _longest_proper_prefix(self, rank: int) -> int | None:
        token = self.tokens[rank]
        return next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def _can_be_neighbours(self, pair: int) -> bool:
        """Do the joined bytes of two tokens (first * 2^32 + second) merge back into just these tokens?"""
        ids = [rank for rank in (pair >> 32, pair & 0xFFFFFFFF) if rank != self.start]
        return self._merge(self.decode(ids)) == ids

    def _merge(self, data: bytes) -> list[int]:
        """Plain merging, lowest rank first; only for the few bytes of one or two tokens."""
        rank_of, never = self.ranks.get, 1 << 60
        parts = [data[i:i + 1] for i in range(len(data))]
        ranks = [rank_of(a + b, never) for a, b in pairwise(parts)]
        while ranks and (lowest := min(ranks)) < never:
            i = ranks.index(lowest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of(parts[i] + parts[i + 1], never)
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] + parts[i], never)
        return [rank_of(part, -1) for part in parts]


_CODECS: dict[str, ByteBpe] = {}


def _codec(name: str, ranks: Broadcast) -> ByteBpe:
    """The worker process's codec; what it remembers serves later tasks too."""
    if name not in _CODECS:
        _CODECS.clear()
        _CODECS[name] = ByteBpe(ranks.value)
    codec = _CODECS[name]
    forget_all_but(codec.pieces, codec.shorter, codec.neighbours)
    return codec


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``ids`` (its token ids) and ``decoded`` (the bytes those ids stand for).

    A null or empty text has no ids and decodes to no bytes.  Keys may be null or repeat; other columns are
    ignored.  No special tokens are recognised or added.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file: a fixed size
    name = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name, shared)
        for batch in slices(batches, 200):
            ids = [codec.encode(value or "") for value in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(ids, pa.list_(pa.int32())), pa.array(map(codec.decode, ids), pa.binary())],
                ["key", "ids", "decoded"])

    schema = f"key {source.schema['key'].dataType.simpleString()}, ids array<int>, decoded binary"
    return source.mapInArrow(encode, schema).withColumnRenamed("key", key)
