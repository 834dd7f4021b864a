"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two fingerprints that differ in few bits differ in at most one bit in at least one of a
few segments. An index therefore holds every fingerprint under each of its segments, and
each fingerprint looks up its own segments and those one bit away. Matches count only when
the complete fingerprints are close enough.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from basketscore.llm.components import components
from basketscore.llm.tables import spare_name, stored, text_or_empty

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS_APART = 3

#: Fingerprints under one segment value up to which they are compared one by one.
BUCKET = 256

_SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words are runs without ASCII white space, with A-Z lower-cased. A bit is set when more
    than half of all shingles (repeats included) have it set in their XXH64.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), _SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    count = len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, _CHUNK):
        chunk = hashes[start : start + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(chunk, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """The columns ``id`` and ``fingerprint`` (the 64 bits as a signed number)."""
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text_or_empty(text_col).alias("text"))

    def marks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(x.as_py(), shingle) for x in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return rows.mapInArrow(marks, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """Start and width of the segments; one of them always holds at most one differing bit."""
    count = max_bits // 2 + 1
    cuts = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _segment(value: Column, start: int, width: int) -> Column:
    return F.shiftrightunsigned(value, start).bitwiseAND((1 << width) - 1) if width < BITS else value


def _bits_apart(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _ball(bits: int) -> list[tuple[int, int]]:
    """Every change of at most ``bits`` bits, with its number of bits."""
    return [(_signed(sum(1 << i for i in chosen)), n) for n in range(bits + 1) for chosen in combinations(range(BITS), n)]


def _lookups(value: Column, segments: list[tuple[int, int]]) -> Column:
    """The segment values to look up: the own ones, and those with one clear bit set.

    Of two segments that differ in one bit one has it clear, so each pair is found once.
    """

    def entry(number: int, key: Column, own: bool) -> Column:
        return F.struct(F.lit(number).alias("segment"), key.alias("key"), F.lit(own).alias("own"))

    found = []
    for number, (start, width) in enumerate(segments):
        own = _segment(value, start, width)
        clear = F.filter(F.array(*(F.lit(_signed(1 << i)) for i in range(width))), lambda bit: own.bitwiseAND(bit) == 0)
        found.append(F.array(entry(number, own, True)))
        found.append(F.transform(clear, lambda bit: entry(number, own.bitwiseOR(bit), False)))
    return F.concat(*found)


def _links_in_crowds(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints that meet at a value near both.

    Two fingerprints are at most ``a + b`` bits apart exactly when some value lies within
    ``a`` bits of one and ``b`` bits of the other. All that reach such a value are linked to
    the smallest of them, so a crowd gets a few links a member instead of all its pairs.
    No more fingerprints than a ball holds can meet at one value.
    """
    inner = max_bits // 2
    changes = F.array(*(F.struct(F.lit(m).alias("mask"), F.lit(n <= inner).alias("close")) for m, n in _ball(max_bits - inner)))
    reached = prints.select("fingerprint", F.inline(changes)).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("at"), "close"
    )
    met = reached.groupBy("at").agg(F.collect_list("fingerprint").alias("all"), F.max("close").alias("close"))
    return (
        met.where(F.col("close") & (F.size("all") > 1))
        .select(F.array_min("all").alias("low"), F.explode("all").alias("high"))
        .where("low < high")
    )


def links(prints: DataFrame, max_bits: int = MAX_BITS_APART, bucket: int = BUCKET) -> DataFrame:
    """Links ``low`` < ``high`` that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` holds distinct values in ``fingerprint``. Up to ``bucket`` fingerprints under
    one segment value are compared one by one; members of larger buckets are linked through
    the values near them, which takes no comparison of all pairs. Both ways are exact.
    """
    segments = _segments(max_bits)
    value, other = F.col("fingerprint"), F.col("other")
    entries = [F.struct(F.lit(n).alias("segment"), _segment(value, *s).alias("key")) for n, s in enumerate(segments)]
    index = prints.select(value.alias("other"), F.inline(F.array(*entries)))
    lookups = prints.select("fingerprint", F.inline(_lookups(value, segments)))
    crowded = stored(index.groupBy("segment", "key").count().where(F.col("count") > bucket).select("segment", "key"), "crowded")

    wanted = (_bits_apart(value, other) <= max_bits) & (~F.col("own") | (value < other))
    for n, s in enumerate(segments[:-1]):  # a pair counts at the first segment that finds it
        wanted &= (F.col("segment") <= n) | (_bits_apart(_segment(value, *s), _segment(other, *s)) > 1)
    pairs = (
        lookups.join(index.join(crowded, ["segment", "key"], "left_anti"), ["segment", "key"])
        .where(wanted)
        .select(F.least(value, other).alias("low"), F.greatest(value, other).alias("high"))
    )
    if crowded.isEmpty():
        return pairs
    members = lookups.join(crowded, ["segment", "key"], "left_semi").select("fingerprint").distinct()
    return pairs.union(_links_in_crowds(members, max_bits))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS_APART,
    bucket: int = BUCKET,
) -> DataFrame:
    """One row per document with its fingerprint and its group of near-duplicates.

    Fingerprints that differ in ``max_bits`` bits or fewer are linked, and so are documents
    connected through others. Returns the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group.

    Null and empty texts have fingerprint zero, which is linked like any other. Repeated
    rows stay, each with the same answer. Rows without an id never name a group; a group of
    only such rows has a null ``component_id``. An empty table gives no rows.
    """
    marked = stored(with_fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = components(links(prints.select("fingerprint"), max_bits, bucket)).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.select("fingerprint", "root").join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


@F.pandas_udf(StringType())
def _hex_fingerprints(texts: pd.Series, shingle: pd.Series) -> pd.Series:
    return pd.Series([f"{fingerprint(text, words):016x}" for text, words in zip(texts, shingle)], dtype=object)


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS, **settings
) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    The document with the smallest id stays, and a row without an id only where no other row of its
    group has one. Where several texts share an id, each row counts on its own: a text that
    is like no other stays, whatever becomes of the rest. Repeated rows become one.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle, **settings).withColumnRenamed(id_col, "id")
    groups = stored(groups, "groups")
    key, mark = spare_name(docs, "judged_id"), spare_name(docs, "judged_fingerprint")
    own_id = docs[f"`{id_col}`"]

    several = groups.groupBy("id").count().where(F.col("id").isNull() | (F.col("count") > 1)).select(F.col("id").alias(key))
    dropped = groups.where(F.col("id") != F.col("component_id")).select(F.col("id").alias(key))
    if several.isEmpty():
        return docs.join(dropped, own_id == F.col(key), "left_anti")

    several = stored(several, "shared-ids")
    alone = docs.where(own_id.isNotNull()).join(dropped.union(several).distinct(), own_id == F.col(key), "left_anti")
    # Groups without any id have no name; there, rows with equal fingerprints count as a group.
    nameless = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    best = groups.groupBy("component_id", nameless.alias("nameless")).agg(
        F.min(F.struct(F.col("id").isNull().alias("last"), "id", "fingerprint")).alias("best")
    )
    best = best.select(F.col("best.id").alias(key), F.col("best.fingerprint").alias(mark))
    shared = docs.join(several, own_id.eqNullSafe(F.col(key)), "left_semi")
    shared = shared.withColumn(mark, _hex_fingerprints(text_or_empty(text_col), F.lit(shingle)))
    found = shared.join(best.withColumnRenamed(mark, "best_mark"), own_id.eqNullSafe(F.col(key)) & (F.col(mark) == F.col("best_mark")), "left_semi")
    return alone.unionByName(found.dropDuplicates([id_col, mark]).drop(mark))
