"""Token counts of texts by a finite-state transducer compiled from a tokenizer's merges.

For a word, byte-pair merges depend on the word's bytes only, and a row of tokens is what the
merges give exactly when every two neighbouring tokens fit together (:meth:`_Merges.fits`).
While a word is read, it is therefore enough to know which tokens may still grow, and which
token stands before each of them. These sets are the states. A transition reads one byte and
carries the number of tokens by which the word's encoding grows, so that a count is a sum over
transitions and no token is ever made. States and transitions are added when first met.

Many texts are read as one string of bytes, cut into chunks of equal length that all advance
together. A chunk maps the state at its start to the one at its end, for every state that the
chunk before may end in. These maps are composed by a parallel prefix scan, which gives the
states that the whole string really passes.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketscore.llm.tables import text_or_empty

#: How the supported tokenizers split texts into words; white space is dropped.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: Characters that are read together; a longer text is cut at white space.
TOGETHER = 2_000_000

#: Bytes in a chunk.
CHUNK = 512

#: States after which a worker starts its transducer anew, to bound its memory.
STATES = 100_000

_NEVER = 1 << 40
_LAST = 256  # added to the last byte of a word
_GAP = 512  # any byte between words
_SPACE, _LETTER, _NUMBER, _SIGN, _UNKNOWN = range(5)

#: Characters that Python and the tokenizers put in lower case alike and that never compose.
_PLAIN = re.compile("[\x00-ɏ‐-‧]*")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files, and the byte.

    Printable bytes stand for themselves, the others follow from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(letter): byte for letter, byte in zip([*printable, *range(256, 512)], [*printable, *others])}


class _Merges:
    """The tokens of a vocabulary as a tree of symbols, and which of them can be neighbours.

    A symbol is a byte, plus ``_LAST`` at the end of a word. A token is named by its node.
    """

    def __init__(self, merges: list, word_end: str):
        self.children: list[dict[int, int]] = [{}]
        self.tokens: set[int] = set()
        self.ranks: dict[tuple[int, int], int] = {}
        # The parts at either edge of a token, each with the rank of the merge that ends it.
        self.first: dict[int, tuple] = {}
        self.last: dict[int, tuple] = {}
        symbols, nodes = {}, {}
        for letter, byte in _byte_letters().items():
            symbols[letter], symbols[letter + word_end] = (byte,), (byte + _LAST,)
        for token in symbols:
            node = nodes[token] = self._node(symbols[token])
            self.first[node] = self.last[node] = ((node, _NEVER),)
        for rank, (left, right) in enumerate(merges):
            token = left + right
            if token in symbols:
                raise ValueError(f"two merges make the token {token!r}")
            symbols[token] = symbols[left] + symbols[right]
            node, a, b = self._node(symbols[token]), nodes[left], nodes[right]
            nodes[token], self.ranks[a, b] = node, rank
            self.first[node] = ((node, _NEVER), (a, rank), *self.first[a][1:])
            self.last[node] = ((node, _NEVER), (b, rank), *self.last[b][1:])
        if any(sum(1 for _ in self._across(a, b)) != 1 for a, b in self.ranks):
            raise ValueError("a token of the vocabulary is never made by the merges")

    def _node(self, symbols: tuple[int, ...]) -> int:
        node = 0
        for symbol in symbols:
            if symbol not in self.children[node]:
                self.children[node][symbol] = len(self.children)
                self.children.append({})
            node = self.children[node][symbol]
        self.tokens.add(node)
        return node

    def _across(self, left: int, right: int) -> Iterator[int]:
        """The ranks of merges that join parts of two neighbours before their own merges do.

        Of equal ranks the leftmost pair merges first.
        """
        for a, a_ends in self.last[left]:
            for b, b_ends in self.first[right]:
                rank = self.ranks.get((a, b), _NEVER)
                if rank < a_ends and rank <= b_ends:
                    yield rank

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are next to each other; 0 is the start of a word."""
        return not left or next(self._across(left, right), None) is None


class TokenCounter:
    """Counts the tokens of texts as the tokenizer of a ``tokenizer.json`` makes them."""

    def __init__(self, content: str):
        found = json.loads(content)
        model, split = found["model"], found["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or split != WORD_PATTERN:
            raise ValueError("only BPE tokenizers with word ends and the pattern WORD_PATTERN are supported")
        self.merges = _Merges([m.split(" ") if isinstance(m, str) else m for m in model["merges"]], model["end_of_word_suffix"])
        self.library = Tokenizer.from_str(content)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in found["added_tokens"]) or r"(?!)")
        self.kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self._start()

    def _start(self) -> None:
        """An empty transducer; state 0 is the start of a word, column 0 the gap between words."""
        self.states = [((0, 0, 0),)]
        self.numbers = {self.states[0]: 0}
        self.columns = np.zeros(_GAP + 1, np.int64)
        self.symbols = [_GAP]
        self.table = np.zeros((1024, 128), np.int32)  # next state * 256 + tokens + 128, or 0 if not met yet
        self.table[0, 0] = 128

    def _transition(self, state: int, symbol: int) -> int:
        """The table entry for reading ``symbol`` in ``state``.

        A state lists the beginnings of tokens that end here: their node, the token before
        them, and the number of tokens up to there, relative to the number up to here.
        """
        grown = [(self.merges.children[node].get(symbol), before, count) for node, before, count in self.states[state]]
        grown = [entry for entry in grown if entry[0]]
        token, more = next(
            (node, count + 1) for node, before, count in grown if node in self.merges.tokens and self.merges.fits(before, node)
        )
        if symbol >= _LAST:
            return more + 128
        after = ((0, token, 0), *((node, before, count - more) for node, before, count in grown if self.merges.children[node]))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        return number * 256 + more + 128

    def _learn(self, states: np.ndarray, columns: np.ndarray) -> None:
        for state, column in set(zip(states.tolist(), columns.tolist())):
            self.table[state, column] = self._transition(state, self.symbols[column])
        if len(self.states) > len(self.table):
            room = max(len(self.states), 2 * len(self.table)) - len(self.table)
            self.table = np.pad(self.table, ((0, room), (0, 0)))

    def _advance(self, columns: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Reads one chunk per row of ``columns`` from the given states: end states and tokens per byte."""
        tokens = np.empty(columns.shape, np.int8)
        for at in range(columns.shape[1]):
            column = columns[:, at]
            entries = self.table[states, column]
            if not entries.all():
                new = entries == 0
                self._learn(states[new], column[new])
                entries = self.table[states, column]
            states = entries >> 8
            tokens[:, at] = (entries & 255) - 128
        return states, tokens

    def _tokens_by_byte(self, symbols: np.ndarray) -> np.ndarray:
        """How many tokens each symbol adds to the encoding of its word so far."""
        for symbol in np.flatnonzero(np.bincount(symbols, minlength=_GAP)[:_GAP]):
            if not self.columns[symbol]:
                self.columns[symbol] = len(self.symbols)
                self.symbols.append(int(symbol))
        if len(self.symbols) > self.table.shape[1]:
            self.table = np.pad(self.table, ((0, 0), (0, len(self.symbols) + 64 - self.table.shape[1])))

        chunks = -(-len(symbols) // CHUNK)
        columns = np.zeros(chunks * CHUNK, np.int64)
        columns[: len(symbols)] = self.columns[symbols]
        columns = columns.reshape(chunks, CHUNK)

        # Each chunk is read from the start of a word, then from every end of the chunk before.
        runs, ends, tokens = [np.arange(chunks) << 32], [], []
        while len(runs[-1]):
            end, counts = self._advance(columns[runs[-1] >> 32], runs[-1] & 0xFFFFFFFF)
            ends.append((runs[-1] >> 32) + 1 << 32 | end)
            tokens.append(counts)
            following = np.unique(ends[-1][ends[-1] < chunks << 32])
            runs.append(np.setdiff1d(following, np.concatenate(runs), assume_unique=True))
        runs, ends, tokens = map(np.concatenate, (runs, ends, tokens))

        # Run i is followed by run step[i]. Doubling the steps gives the runs from the first on.
        order = np.argsort(runs)
        step = order[np.minimum(np.searchsorted(runs, ends, sorter=order), len(runs) - 1)]
        path = np.zeros(1, np.int64)
        while len(path) < chunks:
            path, step = np.concatenate([path, step[path]]), step[step]
        return tokens[path[:chunks]].ravel()[: len(symbols)]

    def _normal(self, text: str) -> str:
        return text.lower() if _PLAIN.fullmatch(text) else self.library.normalizer.normalize_str(text)

    def _kinds(self, codes: np.ndarray) -> np.ndarray:
        """Whether each character is white space, a letter, a number or a sign to the tokenizer."""
        kinds = self.kinds[codes]
        if (kinds == _UNKNOWN).any():
            split = self.library.pre_tokenizer.pre_tokenize_str
            for code in np.unique(codes[kinds == _UNKNOWN]).tolist():
                twice, joined = len(split(chr(code) * 2)), len(split("a" + chr(code)))
                self.kinds[code] = {(0, 1): _SPACE, (1, 1): _LETTER, (2, 2): _NUMBER}.get((twice, joined), _SIGN)
            kinds = self.kinds[codes]
        return kinds

    def _symbols(self, text: str) -> np.ndarray:
        """The bytes of a normalised text that ends in white space, with ends of words and gaps marked."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kinds = self._kinds(codes)
        ends = np.append(kinds[1:] != kinds[:-1], True) | (kinds == _NUMBER)
        # An apostrophe that no sign precedes forms a word with the ending behind it.
        quotes = np.flatnonzero(codes == ord("'"))
        quotes = quotes[(quotes == 0) | (kinds[quotes - 1] != _SIGN)]
        following = codes[np.minimum(quotes[:, None] + [1, 2], len(codes) - 1)]
        short = np.isin(following[:, 0], [ord(c) for c in "stmd"])
        long = (following[:, None] == [[ord(c) for c in pair] for pair in ("re", "ve", "ll")]).all(2).any(1)
        ends[quotes[short | long]] = False
        ends[quotes[short] + 1] = ends[quotes[long] + 2] = True

        sizes = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        symbols = np.frombuffer(text.encode(), np.uint8).astype(np.int64)
        symbols[np.cumsum(sizes)[ends] - 1] += _LAST
        symbols[np.repeat(kinds == _SPACE, sizes)] = _GAP
        return symbols

    def count(self, texts: Iterable[str]) -> np.ndarray:
        """The number of tokens of each text, without begin, end or padding.

        A special token's own string in a text counts as that one token.
        """
        texts = list(texts)
        totals = np.zeros(len(texts), np.int64)
        for block in _blocks(texts):
            if len(self.states) > STATES:
                self._start()
            rows, parts = [], []
            for row, text in block:
                between = self.special.split(text)
                totals[row] += len(between) - 1
                rows.append(row)
                parts.append("\n".join(map(self._normal, between)) + "\n")
            tokens = self._tokens_by_byte(self._symbols("".join(parts)))
            ends = np.cumsum([len(part.encode()) for part in parts])
            sums = np.append(0, np.cumsum(tokens, dtype=np.int64))[np.append(0, ends)]
            np.add.at(totals, rows, np.diff(sums))
        return totals


def _blocks(texts: list[str]) -> Iterator[list[tuple[int, str]]]:
    """The texts with their positions, in blocks of about ``TOGETHER`` characters."""
    block, size = [], 0
    for row, text in enumerate(texts):
        start = 0
        while start < len(text):
            end = text.find(" ", start + TOGETHER - size)
            end = len(text) if end < 0 else end
            block.append((row, text[start:end]))
            size += end - start
            start = end
            if size >= TOGETHER:
                yield block
                block, size = [], 0
    if block:
        yield block


def read_tokenizer(path: str) -> str:
    """The content of a ``tokenizer.json`` file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def counter(content: str) -> TokenCounter:
    """The counter of a tokenizer file's content, built once per worker."""
    return TokenCounter(content)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``n_bytes`` (in UTF-8) and ``n_tokens`` of every document's whole text.

    ``tokenizer`` is the content of a ``tokenizer.json`` (:func:`read_tokenizer`). A null text counts as
    empty and has no tokens. Repeated rows and rows without an id are counted like any
    other. An empty table gives no rows.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias(id_col), text_or_empty(text_col).alias("n_tokens"))
    rows = rows.select(id_col, F.octet_length("n_tokens").cast("long").alias("n_bytes"), "n_tokens")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = counter(tokenizer).count(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts)], [id_col, "n_bytes", "n_tokens"])

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_bytes long, n_tokens long")
