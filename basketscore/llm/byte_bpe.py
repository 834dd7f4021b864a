"""Byte-level BPE: texts to token ids and back, with the ranks of an existing tokenizer.

A text is split into pieces by the tokenizer's pattern. Inside a piece the pair of
neighbouring tokens with the lowest rank merges first, the leftmost of equal ones, until
no pair has a rank. All new pieces of a batch merge together in one linked list of tokens:
a bucket per rank lists the positions where its pair was seen, and a bitmap over the
buckets, with bitmaps over its words above it, gives the lowest rank that is left in a few
steps. Positions whose pair has changed since are skipped when their bucket comes up. The
work thus follows the number of tokens, however long a single piece is.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from basketscore.llm.tables import text_or_empty

#: How the tokenizer splits texts into pieces: contractions, words, numbers, signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space next to a space.
_LOOSE_SPACE = r" [\t-\r\x1c-\x20\x{85}\p{Z}]|[\t-\r\x1c-\x20\x{85}\p{Z}] "

#: Parts of texts whose tokens a worker remembers from one batch to the next.
REMEMBERED = 300_000

#: Bytes of text that are encoded together; a longer text is on its own.
TOGETHER = 4_000_000

_WORD = 6  # bits of an index that one bitmap word resolves
_MASK = (1 << _WORD) - 1


class RankQueue:
    """Positions by rank, lowest rank first, as buckets under a hierarchy of bitmaps."""

    def __init__(self, ranks: int):
        self.levels: list[dict[int, int]] = [{}]
        while ranks > 1 << _WORD:
            self.levels.append({})
            ranks = (ranks + _MASK) >> _WORD
        self.buckets: dict[int, list[np.ndarray]] = {}

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Puts every position into the bucket of its rank; positions come in order."""
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        for rank, start, end in zip(ranks[[0, *cuts]].tolist(), [0, *cuts.tolist()], [*cuts.tolist(), len(ranks)]):
            bucket = self.buckets.get(rank)
            if bucket is None:
                self.buckets[rank] = [positions[start:end]]
                self._mark(rank)
            else:
                bucket.append(positions[start:end])

    def _mark(self, index: int) -> None:
        for level in self.levels:
            word = index >> _WORD
            bits = level.get(word, 0)
            level[word] = bits | 1 << (index & _MASK)
            if bits:
                return
            index = word

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank with its positions in order, or nothing when all are done."""
        rank = 0
        for level in reversed(self.levels):
            bits = level.get(rank, 0)
            if not bits:
                return None
            rank = rank << _WORD | (bits & -bits).bit_length() - 1
        index = rank
        for level in self.levels:
            word = index >> _WORD
            level[word] ^= 1 << (index & _MASK)
            if level[word]:
                break
            index = word
        parts = self.buckets.pop(rank)
        if len(parts) == 1:
            return rank, parts[0]
        positions = np.sort(np.concatenate(parts))
        return rank, positions[np.append(True, positions[1:] != positions[:-1])]


class ByteBpe:
    """Encodes texts by a table of byte strings and their ranks.

    The ranks must come from byte-pair merges, so that a token never ranks before the
    tokens it is made of.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(pattern).findall
        self.ids_of_bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.none = max(ranks.values()) + 1  # stands beyond both ends of a piece
        pairs = sorted(
            (ranks[token[:i]] * (self.none + 1) + ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        self.pairs, self.merged = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        self.known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, or -1."""
        pair = left * (self.none + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0), self.merged[at], -1)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of each piece as 32-bit numbers."""
        size = sum(map(len, pieces))
        ends = np.cumsum([len(piece) for piece in pieces])
        token = np.append(self.ids_of_bytes[np.frombuffer(b"".join(pieces), np.uint8)], self.none)
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        after[ends - 1] = before[ends - [len(piece) for piece in pieces]] = size
        queue = RankQueue(self.none)

        def look(positions: np.ndarray, lowest: int = 0) -> None:
            ranks = self._rank(token[positions], token[after[positions]])
            found = ranks >= 0
            if (ranks[found] < lowest).any():
                raise ValueError("the ranks do not come from byte-pair merges")
            queue.add(ranks[found], positions[found])

        look(np.arange(size))
        while entry := queue.pop():
            rank, at = entry
            at = at[self._rank(token[at], token[after[at]]) == rank]
            # In a run of equal tokens every second pair overlaps the one before it.
            turn = np.arange(len(at))
            starts = np.append(True, at[1:] != after[at[:-1]])[: len(at)]
            at = at[(turn - np.maximum.accumulate(np.where(starts, turn, 0))) % 2 == 0]
            gone = after[at]
            token[at], token[gone] = rank, -1
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            look(at, rank)
            look(left[left < size], rank)
        left = token[:size] >= 0
        ids = token[:size][left].astype(np.int32).tobytes()
        cuts = (4 * np.cumsum(left)[ends - 1]).tolist()
        return [ids[a:b] for a, b in zip([0, *cuts], cuts)]

    def _learn(self, parts: list[str]) -> dict[str, bytes]:
        """The ids of parts of texts that no piece crosses; new ones merge together."""
        new = set(parts) - self.known.keys()
        plain = [part for part in new if part.removeprefix(" ").isalpha()]  # one piece each
        mixed = {part: tuple(self.split(part)) for part in new.difference(plain)}
        pieces = list(set(chain(plain, *mixed.values())))
        ids = dict(zip(pieces, self.merge([piece.encode("utf-8", "surrogatepass") for piece in pieces]))) if pieces else {}
        ids.update((part, b"".join(map(ids.__getitem__, cut))) for part, cut in mixed.items())
        if len(self.known) < REMEMBERED:
            self.known.update((part, ids[part]) for part in new)
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each text.

        A space between two characters other than white space always starts a piece, so texts
        are cut there and every distinct part is encoded once. Texts where white space
        stands next to a space are cut into pieces right away. Parts of earlier
        batches stay known, the frequent ones among them.
        """
        loose = pc.match_substring_regex(texts, _LOOSE_SPACE).to_numpy(zero_copy_only=False)
        words = pc.split_pattern(texts.filter(pa.array(~loose)), " ")
        pieces = [self.split(text) for text in texts.filter(pa.array(loose)).to_pylist()]

        coded = words.flatten().dictionary_encode()
        starts = words.offsets.to_numpy()[:-1]
        firsts = coded.take(pa.array(starts)).to_pylist()
        parts = [" " + word for word in coded.dictionary.to_pylist()]
        at = coded.indices.to_numpy().astype(np.int64)
        at[starts] = len(parts) + np.arange(len(firsts))  # no space stands before a first word
        parts += firsts
        at = np.concatenate([at, len(parts) + np.arange(sum(map(len, pieces)))])
        parts += chain.from_iterable(pieces)

        ids = self._learn(parts)
        found = [self.known.get(part) or ids.get(part, b"") for part in parts]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        tokens = pa.ListArray.from_arrays(ends // 4, np.frombuffer(b"".join(found), np.int32))
        joined = tokens.take(pa.array(at))
        ends = np.concatenate([[0], np.cumsum([*np.diff(words.offsets.to_numpy()), *map(len, pieces)], dtype=np.int64)])
        whole = pa.ListArray.from_arrays(pa.array(joined.offsets.to_numpy()[ends]), joined.flatten())
        order = np.concatenate([np.flatnonzero(~loose), np.flatnonzero(loose)])
        return whole.take(pa.array(np.argsort(order))) if loose.any() else whole


def read_ranks(path: str) -> bytes:
    """The content of a rank file: per line a token in Base64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


def rank_table(ranks: bytes) -> dict[bytes, int]:
    """The tokens of a rank file's content with their ranks."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=1)
def coder(ranks: bytes, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """The coder of a rank file's content, built once per worker."""
    return ByteBpe(rank_table(ranks), pattern)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``TOGETHER`` bytes of text."""
    part = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False)) // TOGETHER
    cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The ids of every document's whole text: the id column and ``tokens``.

    ``ranks`` is the content of a rank file (:func:`read_ranks`); each task gets a copy. No special
    tokens are used. A null or empty text has an empty list. Repeated rows and rows
    without an id are encoded like any other.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias(id_col), text_or_empty(text_col).alias("tokens"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(ranks, pattern)
        for batch in chain.from_iterable(map(slices, batches)):
            yield pa.RecordBatch.from_arrays([batch.column(0), bpe.encode(batch.column(1))], [id_col, "tokens"])

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, tokens array<int>")


def decode(tokens: DataFrame, ranks: bytes, tokens_col: str = "tokens") -> DataFrame:
    """Adds ``decoded``, the bytes that the ids in ``tokens_col`` stand for."""
    schema = tokens.schema
    at = schema.names.index(tokens_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: token for token, rank in rank_table(ranks).items()}.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else None for ids in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return tokens.mapInArrow(run, StructType([*schema, StructField("decoded", BinaryType())]))
