"""Byte-level BPE encoding and decoding over a ranked vocabulary.

Each match of the split pattern is encoded on its own: the adjacent pair of tokens with the
lowest rank, leftmost first, is merged until no pair is in the vocabulary. A segment tree
over byte positions keeps the best pair at its root, so a merge costs a few updates along
one path instead of a new search. Many short pieces share one array of trees and merge side
by side; a long piece gets a tree of its own.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.common import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_PIECE = 128
NO_PAIR = 1 << 40


class Vocabulary:
    """Token bytes by id, and the rank of every mergeable pair of tokens."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.size = max(self.ranks.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.pairs = {
            self.ranks[token[:cut]] * self.size + self.ranks[token[cut:]]: rank
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        }
        self.pair_keys = np.array(sorted(self.pairs))
        self.pair_ranks = np.array([self.pairs[k] for k in self.pair_keys])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        place = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[place] == key, self.pair_ranks[place], NO_PAIR)


def merge_long(piece: bytes, vocabulary: Vocabulary) -> np.ndarray:
    """Token ids of one piece, by a segment tree of its own."""
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    ids = vocabulary.bytes[np.frombuffer(piece, np.uint8)].tolist()
    after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
    none, pairs, width = NO_PAIR * size, vocabulary.pairs, vocabulary.size
    tree = [none] * (2 * size)

    def key(at: int) -> int:
        rank = pairs.get(ids[at] * width + ids[after[at]]) if after[at] < n else None
        return none if rank is None else rank * size + at

    def put(at: int, value: int) -> None:
        node = at + size
        tree[node] = value
        while node > 1:
            node >>= 1
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

    tree[size : size + n] = map(key, range(n))
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] < none:
        rank, at = divmod(tree[1], size)
        gone = after[at]
        ids[at], ids[gone], after[at] = rank, -1, after[gone]
        if after[at] < n:
            before[after[at]] = at
        put(gone, none)
        put(at, key(at))
        if before[at] >= 0:
            put(before[at], key(before[at]))
    return np.array([x for x in ids if x >= 0])


def merge_short(pieces: list[bytes], size: int, vocabulary: Vocabulary) -> list[bytes]:
    """Token ids of pieces of at most ``size`` bytes, a power of two, merged side by side; each
    piece's ids as little-endian 32-bit numbers."""
    n, none = len(pieces), NO_PAIR * size
    raw = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), np.uint8).reshape(n, size)
    length = np.fromiter(map(len, pieces), np.int64, n)
    ids = np.zeros((n, size + 1), np.int64)
    ids[:, :size] = vocabulary.bytes[raw]
    after = np.tile(np.arange(1, size + 2), (n, 1))
    before = np.tile(np.arange(-1, size), (n, 1))
    live = np.arange(size) < length[:, None]
    tree = np.full((n, 2 * size), none)
    rank = vocabulary.rank(ids[:, : size - 1], ids[:, 1:size])
    paired = (np.arange(1, size) < length[:, None]) & (rank < NO_PAIR)
    tree[:, size : 2 * size - 1] = np.where(paired, rank * size + np.arange(size - 1), none)
    level = size
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2

    def put(row: np.ndarray, at: np.ndarray, value: np.ndarray | int) -> None:
        node = at + size
        tree[row, node] = value
        for _ in range(size.bit_length() - 1):
            node = node >> 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    def key(row: np.ndarray, at: np.ndarray) -> np.ndarray:
        right = after[row, at]
        found = vocabulary.rank(ids[row, at], ids[row, np.minimum(right, size)])
        return np.where((right < length[row]) & (found < NO_PAIR), found * size + at, none)

    row = np.flatnonzero(tree[:, 1] < none)
    while len(row):
        merged, at = np.divmod(tree[row, 1], size)
        gone = after[row, at]
        right = after[row, gone]
        ids[row, at], live[row, gone], after[row, at] = merged, False, right
        before[row, np.minimum(right, size)] = at
        put(row, gone, none)
        put(row, at, key(row, at))
        left = before[row, at]
        inner = left >= 0
        put(row[inner], left[inner], key(row[inner], left[inner]))
        row = row[tree[row, 1] < none]
    flat = ids[:, :size][live].astype("<u4").tobytes()
    ends = (4 * np.cumsum(live.sum(axis=1))).tolist()
    return [flat[a:b] for a, b in zip([0, *ends], ends)]


def encode_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Each piece's token ids as little-endian 32-bit numbers."""
    out: list[bytes] = [b""] * len(pieces)
    by_size: dict[int, list[int]] = {}
    for i, piece in enumerate(pieces):
        if (whole := vocabulary.ranks.get(piece)) is not None:
            out[i] = whole.to_bytes(4, "little")
        elif len(piece) > LONG_PIECE:
            out[i] = merge_long(piece, vocabulary).astype("<u4").tobytes()
        else:
            by_size.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
    for size, members in by_size.items():
        for start in range(0, len(members), 4096):
            part = members[start : start + 4096]
            for i, ids in zip(part, merge_short([pieces[i] for i in part], size, vocabulary)):
                out[i] = ids
    return out


#: A space inside a longer run of white space: a split before it could part a match.
INNER_SPACE = regex.compile(r"\s \s")
WIDE_SPACE = re.compile(r" \s")
#: Marks a text's first word, which has no space before it; no valid text holds this character.
FIRST = "\ud800"


def words_of(text: str) -> list[str]:
    """The text cut at spaces, where no match of the split pattern crosses the cut. Every word
    but the first, which is marked, stands for itself with a space before it."""
    text = FIRST + text
    if WIDE_SPACE.search(text) and INNER_SPACE.search(text):
        return [text]
    return text.split(" ")


class WordEncoder:
    """Encodes texts word by word and remembers the words met lately, in two generations of
    about ``cache_words`` each."""

    cache_words = 500_000

    def __init__(self) -> None:
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.marks = dict(zip(".,", self.encode_words([".", ","])))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word as little-endian 32-bit numbers."""
        raise NotImplementedError

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit numbers."""
        if len(self.known) > self.cache_words:
            self.known, self.older = {}, self.known
        split = [words_of(t) for t in texts]
        new = set().union(*split).difference(self.known)
        rest = []
        for word in new:
            if (ids := self.older.get(word)) is not None:
                self.known[word] = ids
            elif (mark := self.marks.get(word[-1:])) and word[-2:-1].isalpha() and (ids := self.known.get(word[:-1])):
                self.known[word] = ids + mark  # a mark after a letter is always a match of its own
            else:
                rest.append(word)
        plain = [w[1:] if w[:1] == FIRST else " " + w for w in rest]
        self.known.update(zip(rest, self.encode_words(plain)))
        out = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for words in split:
            if len(words[0]) > 1000:
                self.known.pop(words[0], None)
        return out


class Encoder(WordEncoder):
    """Byte-level BPE over a rank file."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.pattern = regex.compile(SPLIT_PATTERN)
        super().__init__()

    def encode_words(self, words: list[str]) -> list[bytes]:
        split = [self.pattern.findall(w) for w in words]
        pieces = list(set().union(*split))
        ids = dict(zip(pieces, encode_pieces([p.encode() for p in pieces], self.vocabulary)))
        return [b"".join(map(ids.__getitem__, parts)) for parts in split]


@lru_cache(1)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids) of every document: the token ids of its whole text, without special tokens.

    ``ranks_path`` is a rank file every executor can open. A null or empty text has no ids.
    Repeated rows and null doc_ids stay as they are; other columns are not read.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = encoder(ranks_path)
        for batch in slices(batches):
            ids = work.encode([x or "" for x in batch.column(1).to_pylist()])
            offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), values)], ["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to (doc_id, ids). Null ids give no bytes.

    The bytes are those of the encoded text; ids in another order may not form valid UTF-8.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(ranks_path).vocabulary.tokens
        for batch in slices(batches):
            column = batch.column(1)
            flat, ends = column.flatten().to_numpy(), np.cumsum(np.diff(column.offsets.to_numpy()))
            texts = [b"".join(map(tokens.__getitem__, part.tolist())) for part in np.split(flat, ends[:-1])]
            yield pa.record_batch([batch.column(0), column, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    filled = encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return filled.mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
