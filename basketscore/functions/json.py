"""Column expressions that read transaction JSON.

A log record's value is a JSON object with ``customer_id``, ``purchase_date`` and
``product``. It is parsed in two steps: first the outer object, keeping ``product`` as
raw JSON text, then that text as a list of items. The two-step parse is more tolerant
than one nested schema: ``product`` may also be a lone object or a string that holds
JSON, and one bad field or item does not discard the rest of the record.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_FIELD = "_corrupt_record"

#: Field of the mark that is put behind a text before it is parsed. Its value is the text's
#: length, so that no text can hold its own mark by accident.
END_FIELD = "_end_of_text"

#: The three fields the scorer reads from a record value. ``purchase_date`` is read as
#: a variant so that only JSON strings count as dates; ``product`` keeps its JSON text.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("purchase_date", T.VariantType()),
        T.StructField(END_FIELD, T.LongType()),
    ]
)

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)

ITEMS_SCHEMA = T.ArrayType(ITEM_SCHEMA)

#: Standard JSON only: no single quotes, and neither ``NaN`` nor ``"NaN"`` as a number.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_record(value: Column) -> Column:
    """Parse a record value (text) into a list of :data:`RECORD_SCHEMA` structs.

    Spark's reader ignores what follows a complete JSON value. The text is therefore read
    as the first element of a list that ends in a mark: a text that is one whole object gives
    exactly that object and the mark (:func:`is_whole_object`).
    """
    marked = F.concat(F.lit("["), value, F.lit(f',{{"{END_FIELD}":'), F.length(value), F.lit("}]"))
    return F.from_json(marked, T.ArrayType(RECORD_SCHEMA), STRICT)


def is_whole_object(parsed: Column, value: Column) -> Column:
    """True when ``value``, parsed by :func:`parse_record`, was one JSON object and nothing else."""
    ended = F.get(parsed, F.lit(1))[END_FIELD] == F.length(value)
    return F.coalesce((F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull() & ended, F.lit(False))


def _end_name(text: Column) -> Column:
    return F.concat(F.lit(END_FIELD), F.length(text))


def _before_mark(parsed: Column, mark: Column, name_of: Callable[[Column], Column]) -> Column:
    """The first of the two elements of ``parsed`` if the second is the mark, else NULL.

    The one-element list binds ``parsed`` to a name, so that its text is read once, not once per use.
    """
    whole = F.transform(F.array(parsed), lambda x: F.when((F.size(x) == 2) & (name_of(F.get(x, F.lit(1))) == mark), F.get(x, F.lit(0))))
    return F.get(whole, F.lit(0))


def parse_list(text: Column) -> Column:
    """The JSON text of each element when the whole text is one JSON array, else NULL."""
    marked = F.concat(F.lit("["), text, F.lit(',["'), _end_name(text), F.lit('"]]'))
    return _before_mark(F.from_json(marked, "array<array<string>>", STRICT), _end_name(text), lambda last: F.get(last, F.lit(0)))


def is_json_object(parsed: Column) -> Column:
    """True when the parsed value was a JSON object; false for broken JSON, bare
    scalars, arrays, ``null`` and empty text."""
    return F.coalesce(parsed.isNotNull() & parsed[CORRUPT_FIELD].isNull(), F.lit(False))


def variant_string(v: Column) -> Column:
    """The content of a JSON string held in a variant; NULL for any other JSON type."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def parse_items(product: Column) -> Column:
    """Read product JSON text as ``array<struct<name, price, quantity>>``.

    An array gives its elements in order and a lone object a one-item list; NULL and
    any other text give NULL, also an array or object with more text behind it. A NULL
    element stays a NULL item. ``price`` accepts JSON numbers only; ``quantity`` accepts
    32-bit JSON integers only (``2.0`` is NULL).

    The text is read as the first element of a list that ends in an item named as a mark.
    An element that is no object makes the typed read fail, so such a list is read again
    element by element; that element gives an item without values.
    """

    def read(schema: T.DataType, opened: str, closed: str, name_of: Callable[[Column], Column]) -> Column:
        marked = F.concat(F.lit("["), product, F.lit(f',{opened}{{"name":"'), _end_name(product), F.lit(f'"}}{closed}]'))
        return _before_mark(F.from_json(marked, T.ArrayType(schema), STRICT), _end_name(product), name_of)

    items = read(ITEMS_SCHEMA, "[", "]", lambda last: F.get(last, F.lit(0))["name"])
    lone = F.filter(F.array(read(ITEM_SCHEMA, "", "", lambda last: last["name"])), lambda item: item.isNotNull())
    one_by_one = F.transform(parse_list(product), lambda x: F.from_json(x, ITEM_SCHEMA, STRICT))
    return F.coalesce(items, F.nullif(lone, F.array().cast(ITEMS_SCHEMA)), one_by_one)


def ids_as_written(text: Column, *fields: str) -> Column:
    """The numbers with a fraction or an exponent that ``text`` gives for the id ``fields``, as written.

    Spark's reader returns such a number in its own spelling (``1.5`` for ``1.50``).
    """
    number = r"-?[0-9]+(?=[.eE])(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    return F.regexp_extract_all(text, F.lit(rf'"(?:{"|".join(fields)})"\s*:\s*({number})'), F.lit(1))


def as_written(parsed_id: Column, written: Column) -> Column:
    """An id in the spelling that :func:`ids_as_written` found for its number, else unchanged.

    Where a text spells one number in several ways, the last one counts.
    """
    same = F.filter(written, lambda x: x.try_cast("double") == parsed_id.try_cast("double"))
    fractional = parsed_id.contains(".") | parsed_id.contains("E")
    return F.when(fractional, F.coalesce(F.try_element_at(same, F.lit(-1)), parsed_id)).otherwise(parsed_id)


def json_string(text: Column) -> Column:
    """The text as a quoted JSON string; ``null`` for NULL."""
    listed = F.to_json(F.array(text))
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


def _json_double(x: Column) -> Column:
    """Shortest decimal text of a double that reads back as the same value, always with
    a fractional digit and never in exponent form (``3.0``, ``0.00001``)."""
    plain = x.cast("string")  # beyond 0.001 to 10,000,000 with one digit, a fraction and an exponent
    sign = F.when(x < 0, "-").otherwise("")
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(plain, "E", 1), r"\.0$", ""), r"[-.]", "")
    exponent = F.substring_index(plain, "E", -1).try_cast("int")
    padded = F.rpad(digits, F.greatest(exponent + 1, F.length(digits)), F.lit("0"))
    fraction = F.substring(padded, exponent + 2, F.length(padded))
    widened = F.when(exponent < 0, F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)).otherwise(
        F.concat(sign, F.substring(padded, F.lit(1), exponent + 1), F.lit("."), F.when(fraction == "", "0").otherwise(fraction))
    )
    return (
        F.when(x.isNull(), F.lit("null"))
        .when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit("null"))
        .when(plain.contains("E"), widened)
        .otherwise(plain)
    )


def items_json(items: Column) -> Column:
    """Compact JSON text of an item list, keys in the order name, price, quantity.

    NULL fields and NULL items are written as ``null``; a NULL list is the text
    ``null``. This is the canonical form the transaction archive stores.
    """

    def one(x: Column) -> Column:
        qty = F.coalesce(x["quantity"].cast("string"), F.lit("null"))
        body = F.concat(
            F.lit('{"name":'), json_string(x["name"]), F.lit(',"price":'), _json_double(x["price"]), F.lit(',"quantity":'), qty, F.lit("}")
        )
        return F.when(x.isNull(), F.lit("null")).otherwise(body)

    return F.when(items.isNull(), F.lit("null")).otherwise(
        F.concat(F.lit("["), F.array_join(F.transform(items, one), ","), F.lit("]"))
    )
