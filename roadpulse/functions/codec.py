"""Payload codec: topic bytes to typed fields and typed rows back to JSON.

Decoding is permissive, the way a stream stage must be: a payload that is not
a JSON object (priming text, truncated or empty text, arrays) decodes to all
null fields instead of failing the batch, and a mistyped field nulls only
itself. Everything runs in the JVM (``from_json`` / ``to_json``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value: Column | str) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(as_column(value).cast("string"))


# What JSON itself does not allow, but the parser would by default.
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# An object put after the text; it must be the second of two, or the text was not one object.
_END = "__end"
# How the parser writes any number with a fraction or an exponent.
_FRACTION = r"^-?\d+\.\d+(E-?\d+)?\z"
# Put between the values of a plain record; JSON allows it in none of them.
_BETWEEN = "\x1f"


def is_json_object(text: Column | str) -> Column:
    """TRUE when the whole text is one JSON object (even ``{}``); FALSE for anything else, NULL included."""
    return decode_fields(text, T.StructType([T.StructField("any", T.StringType())])).isNotNull()


def _whole_number(value: Column, kind: T.DataType) -> Column:
    """A VARIANT as an integer type; NULL for values of another kind, fractions like 3.0 included."""
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", kind.simpleString()))


def _as_written(decoded: Column, text: Column, name: str) -> Column:
    """``decoded``, or the number as the text has it if it holds one of that value under ``name``."""
    numbers = F.regexp_extract_all(text, F.lit(f'"{re.escape(name)}"\\s*:\\s*(-?\\d[\\d.eE+-]*)'))
    same = F.filter(numbers, lambda n: n.try_cast("double") == decoded.try_cast("double"))
    return F.when(decoded.rlike(_FRACTION), F.coalesce(F.try_element_at(same, F.lit(-1)), decoded)).otherwise(decoded)


def _plain_pattern(schema: T.StructType) -> str:
    """Matches a plain text with a group for each field, empty where the field's value is NULL."""
    inside = r'(?>[^"\\' + "".join(f"\\x{c:02x}" for c in range(32)) + "]*)"  # faster than a possessive quantifier
    end = r'(?:, ?(?=")|(?=\}))'
    other = rf'null|true|false|"{inside}"|-?(?:0|[1-9]\d{{0,8}})(?:\.\d{{1,9}})?'

    def field(f: T.StructField) -> str:
        # A string keeps its opening quote, which tells an empty one from none.
        value = rf"(0|-?[1-9]\d{{0,8}})|{other}" if isinstance(f.dataType, T.IntegralType) else rf'("{inside}(?=")|0|-?[1-9]\d{{0,8}})"?+|null'
        return f'(?:"{re.escape(f.name)}": ?(?:{value}){end})?+'

    names = "|".join(re.escape(f.name) for f in schema.fields)
    return rf'^\{{{"".join(map(field, schema.fields))}(?:"(?!(?:{names})"){inside}": ?(?:{other}){end})*+\}}\z'


def _plain_parts(text: Column, schema: T.StructType) -> Column:
    """The values of a plain text as an array of texts, one more than ``schema`` has fields; any other text gives another size or NULL.

    A plain text is an object with the fields of ``schema`` in their order, then any
    others; no name or string has escapes, and no value is an object or an array. One
    match finds all values, at a fraction of a parser's cost.
    """
    groups = _BETWEEN.join(["", *[f"${i + 1}" for i in range(len(schema.fields))]])
    found = F.regexp_replace(text, F.lit(_plain_pattern(schema)), F.lit(groups))
    # Any other text is left as it was, without the character put between the values.
    return F.when(~text.contains(_BETWEEN), F.split(found, _BETWEEN))


def _typed_parts(parts: Column, schema: T.StructType) -> Column:
    """The struct that :func:`_parsed_fields` makes of a plain text, from its :func:`_plain_parts`; NULL for any other text."""
    def value(f: T.StructField, part: Column) -> Column:
        if isinstance(f.dataType, T.IntegralType):
            return part.try_cast(f.dataType)
        return F.when(part.startswith('"'), F.substring(part, 2, 2**31 - 1)).when(part != "", part)

    fields = [value(f, F.get(parts, F.lit(i))).alias(f.name) for i, f in enumerate(schema.fields, 1)]
    return F.when(F.size(parts) == len(fields) + 1, F.struct(*fields))


def _plain_fields(text: Column, schema: T.StructType) -> Column:
    """Like :func:`_parsed_fields`, but NULL as well for any text that is not plain."""
    # A lambda over the parts, so that they are made once.
    return F.get(F.transform(F.array(_plain_parts(text, schema)), lambda parts: _typed_parts(parts, schema)), F.lit(0))


def _can_be_plain(schema: T.StructType) -> bool:
    return all(isinstance(f.dataType, (T.IntegralType, T.StringType)) for f in schema.fields)


def decode_fields(text: Column | str, schema: T.StructType) -> Column:
    """Parse JSON text into a struct of ``schema``; NULL unless the whole text is one JSON object.

    Field names match case-sensitively and a repeated name keeps its last
    value, whatever its kind. A value that is no string becomes its JSON text in a
    STRING field; in an integer field all but whole numbers in range become NULL.

    Most records are plain enough to be read without a parser; the others are parsed.
    """
    if not _can_be_plain(schema):
        return _parsed_fields(as_column(text), schema)
    # A lambda over the text, so that it is made once.
    return F.get(F.transform(F.array(as_column(text)), lambda t: F.coalesce(_plain_fields(t, schema), _parsed_fields(t, schema))), F.lit(0))


def _parsed_fields(text: Column, schema: T.StructType) -> Column:
    """:func:`decode_fields` by a JSON parser, for any text.

    Integer fields are read as VARIANT, which takes values of any kind, so that a
    mistyped one neither fails its record nor leaves an earlier value in place.
    """
    whole = {f.name for f in schema.fields if isinstance(f.dataType, T.IntegralType)}
    read = T.StructType([T.StructField(f.name, T.VariantType() if f.name in whole else f.dataType) for f in schema.fields]
                        + [T.StructField(_END, T.BooleanType())])
    objects = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":true}}]')), T.ArrayType(read), _STRICT)

    def typed(found: Column) -> Column:
        first = F.get(found, F.lit(0))
        return F.struct(*[(_whole_number(first[f.name], f.dataType) if f.name in whole
                           else _as_written(first[f.name], text, f.name) if isinstance(f.dataType, T.StringType)
                           else first[f.name]).alias(f.name) for f in schema.fields])

    # Lambdas over the parsed array, so that it is parsed once.
    alone = F.filter(F.array(objects), lambda found: (F.size(found) == 2) & F.get(found, F.lit(0)).isNotNull() & F.get(found, F.lit(1))[_END])
    return F.get(F.transform(alone, typed), F.lit(0))


def decode(df: DataFrame, schema: T.StructType, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode a binary or text payload column into the columns of ``schema``.

    ``keep`` lists envelope columns (partition, offset, timestamp, ...) to carry
    in front of the decoded fields. Every input row gives one output row.

    The parsed struct is emitted through a one-element ``inline`` generator.
    Catalyst cannot push a filter on generated columns below the generator, so
    a filter on decoded fields (the alert rules) runs on the parsed row
    instead of being rewritten into a second ``from_json`` per payload.

    The text, its parts and the struct are columns of their own, one made from the
    other, which Spark compiles; inside the generator or a lambda it would interpret them.
    """
    text = payload_text(value) if isinstance(df.schema[value].dataType, T.BinaryType) else F.col(value)
    rows = df.select(*keep, text.alias("__text"))
    fields = _parsed_fields(F.col("__text"), schema)
    if _can_be_plain(schema):
        rows = rows.withColumn("__parts", _plain_parts(F.col("__text"), schema))
        fields = F.coalesce(_typed_parts(F.col("__parts"), schema), fields)
    return rows.select(*keep, fields.alias("__fields")).select(*keep, F.inline(F.array("__fields")))


def encode(columns: list[str] | tuple[str, ...]) -> Column:
    """Compact JSON object of the given columns, in order; NULL fields are omitted.

    Spark writes no white space between tokens, escapes quote, backslash and
    control characters, and leaves other characters (non-ASCII included) as
    they are.
    """
    return F.to_json(F.struct(*[F.col(c) for c in columns]))
