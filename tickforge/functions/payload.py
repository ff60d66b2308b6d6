"""JSON payload functions: typed parsing, exact JSON-type checks, encoding.

Payloads are parsed with ``from_json`` into a struct whose leaf fields are
``VARIANT``.  Only the named fields are materialised (Jackson skips the
rest, including large ``note`` strings), and ``schema_of_variant`` reports
each leaf's JSON type, so a price quoted as a string can be told apart from
a number without leaving the JVM.  Bare ``NaN`` and ``Infinity`` parse as
doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.config import DEFAULT_CONFIG

#: Tick fields of a feed with the default currencies.
TICK_FIELDS = DEFAULT_CONFIG.tick_fields

TICK_STRUCT_DDL = "struct<" + ",".join(f"{n}:{t}" for n, t in TICK_FIELDS) + ">"
PARSED_DDL = f"struct<data:{TICK_STRUCT_DDL}>"

_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOAT_KINDS = ("DOUBLE", "FLOAT")

#: Key that marks the end of a parsed text.  A payload that holds it is refused, so none can pretend to be complete.
_END = "tickforge.end-of-payload"


def _variant_struct(fields) -> str:
    return "struct<" + ", ".join(f"`{f}`: variant" for f in fields) + ">"


def json_kind(value: Column) -> Column:
    """JSON type of a variant value: 'STRING', 'BIGINT', 'DECIMAL(p,s)', 'OBJECT<...>', 'VOID', ..."""
    return F.schema_of_variant(value)


def is_json_string(value: Column) -> Column:
    return json_kind(value) == F.lit("STRING")


def is_json_number(value: Column) -> Column:
    kind = json_kind(value)
    return kind.isin(*_INTEGER_KINDS, *_FLOAT_KINDS) | kind.startswith("DECIMAL")


def is_json_integer(value: Column) -> Column:
    kind = json_kind(value)
    return kind.isin(*_INTEGER_KINDS) | kind.rlike(r"^DECIMAL\(\d+,0\)$")


def is_json_object(value: Column) -> Column:
    return json_kind(value).startswith("OBJECT")


def json_string(value: Column) -> Column:
    """The string value, or null when the JSON value is missing, null or not a string."""
    return F.when(is_json_string(value), F.variant_get(value, "$", "string"))


def json_double(value: Column) -> Column:
    """The number as a double (NaN kept), or null when it is missing, null or not a number."""
    return F.when(is_json_number(value), F.variant_get(value, "$", "double"))


def json_long(value: Column) -> Column:
    """The integer as a bigint, or null when missing, null, fractional, non-numeric or out of range."""
    return F.when(is_json_integer(value), F.try_variant_get(value, "$", "bigint"))


def tick_variants(raw: Column, fields=TICK_FIELDS) -> Column:
    """Parse a payload into ``struct<smoke_test, data: struct<tick fields>>`` of variants.

    The struct is null or has a null ``data`` when the text is not a JSON
    object holding an object ``data``, or has more text after it.
    """
    data = _variant_struct(n for n, _ in fields)
    return parse_json_object(raw, f"struct<smoke_test: variant, data: {data}>")


def typed_tick(data: Column, fields=TICK_FIELDS) -> Column:
    """Typed tick struct from the variant ``data`` struct of :func:`tick_variants`."""
    casts = {"string": json_string, "double": json_double, "bigint": json_long}
    return F.when(
        data.isNotNull(),
        F.struct(*[casts[t](data[n]).alias(n) for n, t in fields]),
    )


def with_tick_variants(df: DataFrame, raw, name: str = "_tick", fields=TICK_FIELDS) -> DataFrame:
    """Add the variant parse of a payload as its own column (one ``from_json`` per row).

    Expressions that read several fields of the parse must read this column:
    inside conditional expressions Spark does not share a repeated
    ``from_json``, so referring to the parse directly would re-parse the
    payload for every field.
    """
    raw_col = F.col(raw) if isinstance(raw, str) else raw
    return df.withColumn(name, tick_variants(raw_col, fields))


def with_parsed_tick(df: DataFrame, raw, keep, name: str = "parsed", fields=TICK_FIELDS) -> DataFrame:
    """``keep`` columns plus the typed ``struct<data: ...>`` parse of ``raw``, parsed once per row."""
    staged = with_tick_variants(df.select(*keep, (F.col(raw) if isinstance(raw, str) else raw).alias("_raw")), "_raw", fields=fields)
    return staged.select(*keep, F.struct(typed_tick(F.col("_tick.data"), fields).alias("data")).alias(name))


#: A price or volume that is no finite number, as ``to_json`` writes it.  A quote within a text is escaped, so
#: this can only match a field, never a part of a text.
_QUOTED_NUMBER = r'"((?:price|volume)_\w+)":"(NaN|-?Infinity)"'


def encode_json(record: Column) -> Column:
    """Record -> UTF-8 JSON bytes with nulls written explicitly and NaN prices and volumes as bare ``NaN``."""
    text = F.to_json(record, {"ignoreNullFields": "false"})
    return F.regexp_replace(text, _QUOTED_NUMBER, '"$1":$2').cast("binary")


def parse_json_object(raw: Column, schema: str) -> Column:
    """Parse a text that is one JSON object and nothing else; null for any other text.

    ``schema`` is a struct or map type.  Spark's parser stops at the end of the first value and takes single
    quotes, so the text is parsed as the first of two array elements, with quotes as JSON has them.  The second is a
    mark that the parser only reaches if the text before it is complete.  Bare NaN counts as a number.
    """
    if schema.startswith("struct<"):
        schema = f"struct<`{_END}`: variant, {schema.removeprefix('struct<')}"
    marked = F.when(~F.contains(raw, F.lit(_END)), F.concat(F.lit("["), raw, F.lit(f',{{"{_END}":1}}]')))
    parsed = F.from_json(marked, f"array<{schema}>", {"allowSingleQuotes": "false"})
    # A lambda's variable is computed once, however often it is used.
    return F.transform(F.array(parsed), lambda values: F.when((F.size(values) == 2) & F.get(values, F.lit(1))[_END].isNotNull(), F.get(values, F.lit(0))))[0]


def is_json_object_text(raw: Column) -> Column:
    """True when the text is a JSON object and nothing else (bare NaN accepted as a number)."""
    return parse_json_object(raw, "map<string,string>").isNotNull()
