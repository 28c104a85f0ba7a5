"""Parse JSON objects from arbitrary, possibly malformed text."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    expr,
    from_json,
    left,
    lit,
    regexp_replace,
    replace,
    when,
    zip_with,
)

from gaugeline.schemas import Schema, to_ddl

_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_ESCAPED_ASCII = r"\\u00[2-7]"
_STRICT_OPTIONS_SQL = f"map{tuple(chain(*_STRICT_OPTIONS.items()))}"
# Predicates, by field type, for a fraction, negative zero, NaN or infinity coerced by the parser.
_MISPARSE_CONDITIONS = {
    "string": (
        r"NOT contains({0}, ':') AND contains({0}, '.') AND {0} RLIKE r'^[\d.E-]+$'"
        """ OR {0} IN ('0', '"NaN"', '"Infinity"', '"-Infinity"')"""
    ),
    "double": "abs({0}) = double('Infinity')",
    "boolean": "false",
}


def explode_json_object(column: str, schema: Schema) -> Column:
    """Parse the leading JSON object in ``column`` as a ``schema`` struct, or null if there is none.

    Missing and wrongly typed fields are null. Spark flags both type mismatches and syntax errors
    as corrupt, so the few corrupt records are reparsed with an empty schema to tell them apart.
    Spark also reformats numbers in string fields and reads ``INF`` as infinity; these rare records
    are repaired and reparsed.

    This is a generator that yields exactly one row. With a plain expression, every filter on a
    field would be pushed below it and parse the JSON again.
    """

    def from_json_sql(json_expr: str, read_schema: Schema) -> str:
        return f"from_json({json_expr}, '{to_ddl({**read_schema, _CORRUPT_RECORD_COLUMN: 'string'})}', {_STRICT_OPTIONS_SQL})"

    json_expr = f"string(`{column}`)"
    is_well_formed = f"found.{_CORRUPT_RECORD_COLUMN} IS NULL OR {from_json_sql(json_expr, {})}.{_CORRUPT_RECORD_COLUMN} IS NULL"
    misparse_checks = [
        _MISPARSE_CONDITIONS[dtype].format(f"found.`{name}`")
        for name, dtype in schema.items()
    ]
    return expr(f"""explode_outer(transform(
        filter(array({from_json_sql(json_expr, schema)}), found -> {is_well_formed}),
        found -> if({" OR ".join(misparse_checks) or False}, {from_json_sql(_repair_json_sql(json_expr, schema), schema)}, found)
    ))""")


def _repair_json_sql(json_expr: str, schema: Schema) -> str:
    """Build SQL that quotes bare numbers in string fields and nulls ``INF`` in double fields."""
    string_fields = "|".join(
        name for name, dtype in schema.items() if dtype == "string"
    )
    quoted_expr = rf"""regexp_replace({json_expr}, r'("(?:{string_fields})"\s*:\s*)([-\dNI][\w.+-]*)', '$1"$2"')"""
    double_fields = "|".join(
        name for name, dtype in schema.items() if dtype == "double"
    )
    return rf"""regexp_replace({quoted_expr}, r'("(?:{double_fields})"\s*:\s*)("?)[+-]INF\2', '$1null')"""


def parse_array_items(column: str, schema: Schema) -> Column:
    """Parse the leading JSON array in ``column`` into JSON strings, with null for non-objects."""
    text = expr(_repair_json_sql(f"string(`{column}`)", schema))
    return zip_with(
        from_json(text, "array<string>", _STRICT_OPTIONS),
        from_json(_mark_strings(text), "array<string>", _STRICT_OPTIONS),
        lambda item, marked_item: when(infer_json_type(marked_item) == "object", item),
    )


def may_exceed(text: Column, limits: Mapping[str, float]) -> Column:
    """Prefilter raw JSON: return false only if no field in ``limits`` can exceed its limit.

    A regex search is much cheaper than parsing (Palkar et al., "Filter Before You Parse", 2018).
    A record is ruled out if every occurrence of a field is followed by null or a plain decimal
    below the limit. Exponents, NaN and escapes that could encode a key are left to the parser.
    """
    candidate_patterns = [
        rf'"{name}"(?!\s*:\s*(?:{_below_limit_pattern(limit)})\s*[,}}])'
        for name, limit in limits.items()
    ]
    return reduce(or_, map(text.rlike, [*candidate_patterns, _ESCAPED_ASCII]))


def _below_limit_pattern(limit: float) -> str:
    """Build a regex matching null and decimals whose integer part is less than the limit's."""
    digits = str(int(min(max(limit, 0), 1e9)))
    shorter_patterns = [r"\d" * length for length in range(1, len(digits))]
    same_length_patterns = [
        digits[:i] + f"[0-{int(digit) - 1}]" + r"\d" * (len(digits) - i - 1)
        for i, digit in enumerate(digits)
        if digit != "0"
    ]
    return "|".join(
        [
            *(
                rf"-?{int_part}(?:\.\d+)?"
                for int_part in same_length_patterns + shorter_patterns
            ),
            "null",
        ]
    )


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null or contains only JSON whitespace."""
    return text.isNull() | (btrim(text, lit(" \t\r\n")) == "")


def mask_json_values(text: Column) -> Column:
    """Replace plain string values in ``text`` with empty strings and plain numbers with zero.

    Keys, types and syntax errors are preserved: in valid JSON, a quote that follows a letter
    always closes a string, so nothing inside a key is modified.
    """
    key_suffix = r'":(?<=\w":) ?'
    string_pattern = r'"(?:[^"\\\x00-\x1f]++|\\u\p{XDigit}{4})*+"'
    number_pattern = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?=[,}])"
    text = regexp_replace(text, key_suffix + string_pattern, '":""')
    return regexp_replace(text, key_suffix + number_pattern, '":0')


def parse_marked_members(text: Column) -> Column:
    """Parse top-level members into a string map, marking keys and strings with a trailing space.

    Parsed as strings, ``1`` and ``"1"`` are indistinguishable. A space inserted before each quote
    is ignored outside a string and becomes a marker at the end of one. Escapes are rewritten first,
    so that escaped quotes are not marked. Duplicate keys are kept in the map, in order.
    """
    return from_json(_mark_strings(text), "map<string, string>", _STRICT_OPTIONS)


def _mark_strings(text: Column) -> Column:
    for search, replacement in (("\\\\", "\\u005c"), ('\\"', "\\u0022"), ('"', ' "')):
        text = replace(text, lit(search), lit(replacement))
    return text


def strip_marker(name: Column) -> Column:
    return left(name, F.length(name) - 1)


def infer_json_type(value: Column) -> Column:
    """Return the JSON type of a value from :func:`parse_marked_members`."""
    return (
        when(value.isNull(), "null")
        .when(value.endswith(" "), "string")
        .when(value.endswith("}"), "object")
        .when(value.endswith("]"), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
