"""Byte-level BPE encoding and decoding in linear time.

A rank file lists the tokens of a vocabulary in the order of their merges. Text
is split by a pattern and each piece is encoded by itself. An Aho-Corasick
automaton, which works on characters and so gets the bytes as Latin-1, finds
the longest token at every position of the piece. Encoding takes the longest
token that may follow the one before it and goes back when none may. Two tokens
may stand side by side if merging would never have joined anything across their
border; that answer is remembered for each pair. The tokens found are exactly
those of repeated merging by rank.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Splits text into the pieces that are encoded one by one, as the rank files expect.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Most pieces and token pairs that a Python worker remembers.
MAX_REMEMBERED = 500_000
#: The same where the worker also holds the ids of whole texts.
FEW_REMEMBERED = 100_000


def default_rank_file() -> str:
    """The multilingual ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


class Memo(dict):
    """Results of a function by argument; starts anew when it is full."""

    def __init__(self, function, size: int = MAX_REMEMBERED) -> None:
        super().__init__()
        self.function, self.size = function, size

    def __missing__(self, key):
        if len(self) >= self.size:
            self.clear()
        value = self[key] = self.function(key)
        return value


class BytePairCodec:
    """Encodes text to token ids and ids back to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, remembered: int = MAX_REMEMBERED) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.n_ranks = max(self.tokens) + 1
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.shorter = {rank: self._longest_prefix(token) for token, rank in ranks.items()}
        self.split = regex.compile(pattern)
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self.automaton.make_automaton()
        self.joined: dict[tuple[int, int], int] = {}  # two tokens -> the token that they merge into
        self.halves: dict[int, tuple[int, int]] = {}  # a token -> the two that merge into it last
        self.compatible = Memo(self._compatible, remembered)
        for rank in sorted(self.tokens):
            self._learn_merge(rank)
        self.compatible.clear()  # answers given while merges were still unknown
        self.pieces = Memo(self.encode_piece, remembered)

    def _longest_prefix(self, token: bytes) -> int | None:
        """The longest other token that begins the given one."""
        for end in range(len(token) - 1, 0, -1):
            if (prefix := self.ranks.get(token[:end])) is not None:
                return prefix
        return None

    def _learn_merge(self, rank: int) -> None:
        token = self.tokens[rank]
        left = rank
        while (left := self.shorter[left]) is not None:
            right = self.ranks.get(token[self.lengths[left] :])
            if right is not None and max(left, right) < rank and self._compatible((left, right)):
                self.joined[left, right] = rank
                self.halves[rank] = left, right
                return

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether merging by rank leaves a border between the two tokens.

        Undoes the later merge on either side, again and again: what then meets
        at the border must not have a merge that would have come first.
        """
        left, right = pair
        before = self.n_ranks  # merges across the border count only if they rank below this
        while True:
            if self.joined.get((left, right), before) < before:
                return False
            parts_left, parts_right = self.halves.get(left), self.halves.get(right)
            if parts_left and (left > right or not parts_right):
                before, left = left, parts_left[1]
            elif parts_right:
                before, right = right + 1, parts_right[0]
            else:
                return True

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Token ids of one piece, without splitting it."""
        content = piece.encode()
        if (whole := self.ranks.get(content)) is not None:
            return (whole,)
        longest = [0] * (len(content) + 1)
        for end, (rank, size) in self.automaton.iter(content.decode("latin-1")):
            longest[end - size + 1] = rank  # ends grow, so the last one is the longest
        lengths, shorter, compatible = self.lengths, self.shorter, self.compatible
        ids: list[int] = []
        dead = bytearray(len(content) + 1)  # positions from which nothing led to the end
        at, token = 0, longest[0]
        while at < len(content):
            end = at + lengths[token]
            if not dead[end] and (not ids or compatible[ids[-1], token]):
                ids.append(token)
                at = end
                token = longest[at]
            elif (token := shorter[token]) is None:
                dead[at] = 1
                token = ids.pop()
                at -= lengths[token]
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.pieces.__getitem__, self.split.findall(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """The tokens of a rank file by rank: each line has a token's bytes in base 64 and its rank."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def load_codec(rank_file: str, remembered: int = MAX_REMEMBERED) -> BytePairCodec:
    return BytePairCodec(read_ranks(rank_file), remembered=remembered)


def encode(text: Column, rank_file: str | None = None) -> Column:
    """Token ids of each text; null has none."""
    path = rank_file or default_rank_file()

    @F.pandas_udf("array<int>")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = load_codec(path, FEW_REMEMBERED)
        for batch in texts:
            yield pd.Series([np.array(codec.encode(t or ""), "i4") for t in batch], dtype=object)

    return ids(text)


def decode(ids: Column, rank_file: str | None = None) -> Column:
    """The bytes that token ids stand for; null gives none."""
    path = rank_file or default_rank_file()

    @F.pandas_udf("binary")
    def content(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = load_codec(path)
        for batch in batches:
            yield pd.Series([b"" if x is None else codec.decode(x.tolist()) for x in batch])

    return content(ids)


def round_trip(docs: DataFrame, rank_file: str | None = None, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document, the number and digest of its token ids and the digest of what they decode to.

    The ids are digested as decimal numbers joined by commas. Encodes and
    decodes in one pass, so ids never leave the Python worker.
    """
    return docs.select(F.col(id_column), _digests(F.col(text), rank_file).alias("__d")).select(id_column, "__d.*")


def _digests(text: Column, rank_file: str | None) -> Column:
    path = rank_file or default_rank_file()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = load_codec(path)
        decimal = Memo(str)
        for batch in texts:
            rows = []
            for text in batch:
                ids = codec.encode(text or "")
                listed = ",".join(map(decimal.__getitem__, ids)).encode()
                rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def tokenised(docs: DataFrame, rank_file: str | None = None, text: str = "text") -> DataFrame:
    """The documents with their token ids in ``token_ids`` in place of the text."""
    kept = [c for c in docs.columns if c not in (text, "token_ids")]
    return docs.select(*kept, encode(F.col(text), rank_file).alias("token_ids"))
