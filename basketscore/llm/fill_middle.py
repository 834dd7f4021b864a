"""Fill-in-the-middle training texts: the middle of a text moves behind its end, and back.

The texts of a batch are one string of bytes. A scan finds where words end, and each text is
cut at two of these places. All bytes between two cuts move by the same distance, so only the
change of the distance is written down at each cut. The running sum of these changes is the
displacement of every byte, and one scatter puts the whole batch in its new order. The way
back finds the marks in the moved texts, adds up displacements in the same way and gathers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from basketscore.llm.byte_bpe import slices
from basketscore.llm.tables import text_or_empty

#: What stands before the prefix, the suffix and the middle of a moved text.
MARKS = ("<P>", "<S>", "<M>")

_MARKS = np.frombuffer("".join(MARKS).encode(), np.uint8).reshape(3, -1)
_MARK = _MARKS.shape[1]
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts, with the end of the last."""
    texts = texts.cast(pa.large_string())
    _, starts, data = texts.buffers()
    starts = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def _texts(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)).cast(pa.string())


def _displaced(places: list[np.ndarray], shifts: list[np.ndarray], size: int) -> np.ndarray:
    """For each of ``size`` bytes, its position plus the shift that the last place before it sets.

    ``places`` and ``shifts`` hold one array per part of a text, parts in order. A part
    may be empty; the part after it then starts at the same place and wins.
    """
    changes = np.zeros(size + 1, np.int64)
    np.add.at(changes, np.stack(places, 1).ravel(), np.diff(np.stack(shifts, 1).ravel(), prepend=0))
    return np.arange(size) + np.cumsum(changes[:size])


def _move(texts: pa.Array, first: np.ndarray, second: np.ndarray, form: np.ndarray) -> list[pa.Array]:
    """Units, characters in the prefix and in the middle, and the text in its new order."""
    data, starts = _bytes(texts)
    start, end = starts[:-1], starts[1:]
    space = _SPACE[data]
    ending = ~space & np.append(space[1:], True)[: len(data)]
    ending[end[end > start] - 1] = True
    unit_ends = np.append(np.flatnonzero(ending) + 1, len(data))
    before = np.searchsorted(unit_ends[:-1], start, "right")
    units = np.searchsorted(unit_ends[:-1], end, "right") - before

    def place(units_before: np.ndarray) -> np.ndarray:
        return np.where(units_before > 0, unit_ends[before + units_before - 1], start)

    first, second = first % (units + 1), second % (units + 1)
    moved, suffix_first = form != "plain", form == "spm"
    cut = np.where(moved, place(np.minimum(first, second)), end)
    resume = np.where(moved, place(np.maximum(first, second)), end)

    sizes = end - start + 3 * _MARK * moved
    new_starts = np.append(0, np.cumsum(sizes))
    new = new_starts[:-1]
    prefix, suffix = cut - start, end - resume
    prefix_mark = new + suffix_first * (_MARK + suffix)
    suffix_mark = new + ~suffix_first * (_MARK + prefix)
    middle_mark = new + 2 * _MARK + prefix + suffix
    out = np.empty(new_starts[-1], np.uint8)
    shifts = [np.where(moved, prefix_mark + _MARK, new) - start, middle_mark + _MARK - cut, suffix_mark + _MARK - resume]
    out[_displaced([start, cut, resume], shifts, len(data))] = data
    for mark, at in zip(_MARKS, (prefix_mark, suffix_mark, middle_mark)):
        out[at[moved, None] + np.arange(_MARK)] = mark

    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return [
        pa.array(units),
        pa.array(chars[cut] - chars[start], mask=~moved),
        pa.array(chars[resume] - chars[cut], mask=~moved),
        _texts(out, new_starts),
    ]


def _move_back(texts: pa.Array, form: np.ndarray) -> pa.Array:
    """The texts before :func:`_move`, from the moved texts and their forms alone."""
    data, starts = _bytes(texts)
    moved, suffix_first = form != "plain", (form == "spm")[form != "plain"]
    at = np.flatnonzero(data[: len(data) - _MARK + 1] == _MARKS[0, 0]) if len(data) >= _MARK else np.empty(0, np.int64)
    at = at[(data[at[:, None] + np.arange(_MARK)][:, None] == _MARKS).all(2).any(1)]
    text = np.searchsorted(starts, at, "right") - 1
    at = at[moved[text] & (at + _MARK <= starts[text + 1])].reshape(-1, 3)  # each moved text has its three marks

    begin = np.stack([starts[:-1]] * 3, 1)  # of prefix, middle and suffix in the moved text
    size = np.stack([np.diff(starts), np.zeros_like(starts[1:]), np.zeros_like(starts[1:])], 1)
    parts = at + _MARK
    sizes = np.column_stack([at[:, 1:], starts[1:][moved]]) - parts
    swap = np.where(suffix_first[:, None], [1, 2, 0], [0, 2, 1])
    begin[moved], size[moved] = np.take_along_axis(parts, swap, 1), np.take_along_axis(sizes, swap, 1)

    new_starts = np.append(0, np.cumsum(size.sum(1)))
    new = new_starts[:-1, None] + np.cumsum(size, 1) - size
    places = _displaced(list(new.T), list((begin - new).T), int(new_starts[-1]))
    return _texts(data[places], new_starts)


def _draw(id_col: str, seed: int, number: int) -> Column:
    """The ``number``-th eight hexadecimal digits of the digest of seed and id, as a number."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), text_or_empty(id_col)).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, moved: int = 50, suffix_first: int = 80
) -> DataFrame:
    """Moves the middle of ``moved`` percent of the texts to their end.

    A unit is a word with the white space before it, or white space at the end of a text.
    The middle starts and ends at random unit ends, which depend on seed and id only.
    ``suffix_first`` percent of the moved texts start with the suffix (form ``spm``), the
    others with the prefix (``psm``).

    Returns the id, ``units``, ``form``, ``prefix_chars``, ``middle_chars`` (null if plain) and ``output``. A
    text that is empty or null or that contains a mark stays as it is (``plain``). Rows with
    the same id are cut by the same draws; a null id counts as an empty one.
    """
    text = text_or_empty(text_col)
    plain = (text == "") | (_draw(id_col, seed, 2) % 100 >= moved)
    for mark in MARKS:
        plain |= text.contains(mark)
    form = F.when(plain, "plain").when(_draw(id_col, seed, 3) % 100 < suffix_first, "spm").otherwise("psm")
    rows = docs.select(
        F.col(f"`{id_col}`").alias(id_col), text.alias("output"), _draw(id_col, seed, 0).alias("a"), _draw(id_col, seed, 1).alias("b"), form.alias("form")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(slices, batches)):
            ids, texts, a, b, forms = batch.columns
            made = _move(texts, a.to_numpy(), b.to_numpy(), forms.to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([ids, made[0], forms, *made[1:]], names)

    names = [id_col, "units", "form", "prefix_chars", "middle_chars", "output"]
    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {id_type}, units long, form string, prefix_chars long, middle_chars long, output string")


def restore(moved: DataFrame, output_col: str = "output", form_col: str = "form") -> DataFrame:
    """Adds ``restored``, the original text, found from a moved text and its form alone."""
    rows = moved.select(F.lit(0), output_col, form_col, "*")
    schema = StructType([*moved.schema, StructField("restored", StringType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(slices, batches)):
            _, texts, forms, *columns = batch.columns
            yield pa.RecordBatch.from_arrays([*columns, _move_back(texts, forms.to_numpy(zero_copy_only=False))], schema.names)

    return rows.mapInArrow(run, schema)
