"""Strict JSON parsing that detects malformed input and preserves numeric literals.

By default, ``from_json`` accepts single quotes and NaN, ignores content after the first value,
returns partial results on a syntax error, and normalizes ``1e3`` to ``1000.0``.
These functions prevent that while parsing typical input only once.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltally.functions.binding import let

_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)
_STRICT_PARSER_OPTIONS = {
    **_UNLIMITED_PARSER_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_STRING_LITERAL = r'\A"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"\z'

# Matches numbers that the parser would normalize or be slow to parse. May also match in strings.
_UNUSUAL_NUMBER = (
    r"[:,\[]\s*+(?:-?[0-9]++[.eE][-+.eE0-9]*+|-0|-?[0-9]{100,}+)\s*+[,\]}]"
)
_UP_TO_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+)(?=\s*+[,\]}])"
)


def parse_json(
    text: Column, schema: str, options: dict[str, str] = _UNLIMITED_PARSER_OPTIONS
) -> Column:
    """Parse like ``from_json`` with a ``schema`` of strings, but preserve numeric literals.

    If the input matches ``_UNUSUAL_NUMBER``, its numbers are quoted and wrapped in markers that are
    stripped after parsing. The marker is a hash of the input, so it cannot collide with the content.
    """

    def parse_with_marker(marker: Column) -> Column:
        replacement = F.concat(F.lit('$1"'), marker, F.lit("$2"), marker, F.lit('"'))
        marked_json = F.regexp_replace(text, F.lit(_UP_TO_NEXT_NUMBER), replacement)
        restored_json = F.to_json(F.from_json(marked_json, schema, options))
        # Inside serialized nested values, the added quotes must be stripped as well.
        for token in (
            F.concat(F.lit('\\"'), marker),
            F.concat(marker, F.lit('\\"')),
            marker,
        ):
            restored_json = F.replace(restored_json, token)
        return F.from_json(restored_json, schema, _UNLIMITED_PARSER_OPTIONS)

    lossless = let(F.concat(F.lit("n"), F.sha2(text, 256)), parse_with_marker)
    return F.when(text.rlike(_UNUSUAL_NUMBER), lossless).otherwise(
        F.from_json(text, schema, options)
    )


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse ``text`` as a struct of ``fields_ddl``; return null unless it is one valid object.

    The input is wrapped in an array, followed by a sentinel containing its hash. The sentinel is
    parsed as the second element only if the input is a single complete value. A field declared as
    ``string`` accepts any JSON value and returns its text.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"frame":['), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]}')
    )
    schema = f"frame array<struct<{fields_ddl}, seal string>>, corrupt string"

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["corrupt"].isNull() & (
            F.get(parsed["frame"], 1)["seal"] == sentinel
        )
        return F.when(is_valid, F.get(parsed["frame"], 0))

    return let(
        let(wrapped, lambda raw: parse_json(raw, schema, _STRICT_PARSER_OPTIONS)),
        unwrap,
    )


def is_object_per_element(object_text: Column, field: str) -> Column:
    """Flag which elements of the array ``field`` are objects. Expects a valid JSON object."""
    elements = F.from_json(
        _add_space_after_quotes(object_text),
        f"` {field}` array<string>",
        _UNLIMITED_PARSER_OPTIONS,
    )
    return F.transform(
        elements[f" {field}"], lambda element: _infer_json_type(element) == "object"
    )


def parse_string_literal(text: Column) -> Column:
    """Decode ``text`` if it is exactly one JSON string literal; otherwise return null."""
    parsed_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    return F.when(text.rlike(_STRING_LITERAL), F.get(parsed_array, 0))


def field_types(object_text: Column) -> Column:
    """Return top-level ``(field_name, json_type)`` pairs, keeping the last of duplicate keys."""

    def parse_map(text: Column) -> Column:
        return F.from_json(text, "map<string, string>", _UNLIMITED_PARSER_OPTIONS)

    values = F.map_values(parse_map(_add_space_after_quotes(object_text)))

    def deduplicate_fields(names: Column) -> Column:
        fields = F.zip_with(
            names,
            F.reverse(values),
            lambda name, value: F.struct(
                name.alias("field_name"), _infer_json_type(value).alias("json_type")
            ),
        )
        return F.filter(
            fields,
            lambda field, index: F.array_position(names, field["field_name"])
            == index + 1,
        )

    return let(F.reverse(F.map_keys(parse_map(object_text))), deduplicate_fields)


def _add_space_after_quotes(text: Column) -> Column:
    """Insert a space after every quote so that a value's first character identifies its type.

    Spark parses ``12`` and ``"12"`` to the same string. The JSON remains valid with the spaces.
    """
    return F.replace(text, F.lit('"'), F.lit('" '))


def _infer_json_type(spaced_value: Column) -> Column:
    first_char = F.substring(spaced_value, 1, 1)
    return (
        F.when(spaced_value.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
