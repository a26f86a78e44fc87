"""Strict parsing of JSON lines.

Spark's parser stops at the end of the first object, so it would accept two concatenated records as
one. To detect this, each line is wrapped in an array and followed by a sentinel element. The
sentinel is parsed as the second element only if the object is surrounded by nothing but whitespace.
"""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parse modes for a key. TEXT preserves number literals as written, EXACT_TEXT normalizes them to a
# canonical form, and TYPED returns a variant, which also retains the JSON type.
TEXT, EXACT_TEXT, TYPED = range(3)

# Randomly generated on each run so that it cannot collide with a key in the input.
_SENTINEL_KEY = f"k{uuid4().hex[:16]}"

# Accept only standard JSON, with no length limit on strings or numbers.
_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                 'maxStringLen', '2147483647', 'maxNumLen', '2147483647',
                 'maxNestingDepth', '{depth}', 'columnNameOfCorruptRecord', 'broken')"""

# Variants are built recursively, so unlimited nesting is only safe for schemas without them.
_VARIANT_DEPTH, _ANY_DEPTH = 1000, 2**31 - 1

# The parser converts numbers with a fraction or exponent to strings via a double, which can lose
# precision. _MAYBE_ROUNDED matches the prefix of a value that may be affected, and _NEXT_FRACTION
# matches a line up to and including the next such number.
_MAYBE_ROUNDED = r"""\n(?:-?\d++\.\d|[\[{](?!deleted|removed)|"?-?Infinity)"""
_NEXT_FRACTION = (
    r"""\G((?:"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE])|[^"\d-]++)*+)([-+.\deE]++)"""
)

_RECORD_SQL = f"""IF(
    parsed.broken IS NULL AND size(parsed.{_SENTINEL_KEY}) = 2
        AND get(parsed.{_SENTINEL_KEY}, 1).{_SENTINEL_KEY} IS NOT NULL,
    get(parsed.{_SENTINEL_KEY}, 0), NULL)"""

# A parsed struct keeps the last value of a duplicate key, but a parsed map keeps them all.
_DEDUPLICATE_KEYS_SQL = """
    IF(size(array_distinct(map_keys(record))) = size(record), record, map_from_entries(filter(
        map_entries(record),
        (entry, i) -> NOT array_contains(slice(map_keys(record), i + 2, size(record)), entry.key)
    )))"""


def with_json_record(lines_df: DataFrame, key_modes: Mapping[str, int]) -> DataFrame:
    """Parse the selected top-level keys of ``line`` into a ``record`` struct column.

    ``record`` is null unless the line is exactly one JSON object. ``key_modes`` maps each key to
    its parse mode: ``TEXT``, ``EXACT_TEXT`` or ``TYPED``.
    """

    def build_schema(types_by_mode: Mapping[int, str]) -> str:
        fields = "".join(
            f"`{key}` {types_by_mode.get(mode, 'string')}, "
            for key, mode in key_modes.items()
        )
        return f"struct<{fields}{_SENTINEL_KEY} boolean>"

    parse_sql = text_sql = _from_json_sql(build_schema({}))
    if set(key_modes.values()) != {TEXT}:
        # A variant cannot hold an object with duplicate keys. To avoid dropping those records,
        # fall back to string parsing for the few lines that fail.
        variant_sql = _from_json_sql(
            build_schema({EXACT_TEXT: "variant", TYPED: "variant"})
        )
        target_schema = f"struct<{_wrapper_schema(build_schema({TYPED: 'variant'}))}>"
        parse_sql = f"""transform(array({variant_sql}), first ->
            IF(first.broken IS NULL, CAST(first AS {target_schema}), CAST({text_sql} AS {target_schema})))[0]"""
    record_sql = f"transform(array({parse_sql}), parsed -> {_RECORD_SQL})"
    if TEXT in key_modes.values():
        record_sql = f"transform({record_sql}, found -> {_preserve_number_literals(key_modes, build_schema({}))})"
    return _with_column_barrier(lines_df, "record", f"{record_sql}[0]")


def _preserve_number_literals(key_modes: Mapping[str, int], text_schema: str) -> str:
    """Build SQL that restores number literals in the record ``found``. In the rare case that a
    ``TEXT`` field may have been rounded, reparse with such numbers as sentinel-prefixed strings.
    """
    text_keys = [key for key, mode in key_modes.items() if mode == TEXT]
    prefixes_sql = ", ".join(f"left(found.`{key}`, 12)" for key in text_keys)
    quoted_line_sql = (
        f"""regexp_replace(line, r'{_NEXT_FRACTION}', '$1"{_SENTINEL_KEY}$2"')"""
    )
    unquote_template = (
        rf"""regexp_replace(again.`{{}}`, r'"?{_SENTINEL_KEY}([-+.\deE]+)"?', '$1')"""
    )
    field_exprs = (
        f"{unquote_template.format(key) if key in text_keys else f'found.`{key}`'} AS `{key}`"
        for key in (*key_modes, _SENTINEL_KEY)
    )
    elements_sql = f"{_from_json_sql(text_schema, quoted_line_sql)}.{_SENTINEL_KEY}"
    reparse_sql = (
        f"transform({elements_sql}, again -> struct({', '.join(field_exprs)}))"
    )
    maybe_rounded_sql = (
        rf"concat_ws('\n', '', {prefixes_sql}) RLIKE r'{_MAYBE_ROUNDED}'"
    )
    return f"IF({maybe_rounded_sql}, coalesce(get({reparse_sql}, 0), found), found)"


def with_all_keys(lines_df: DataFrame) -> DataFrame:
    """Like ``with_json_record``, but ``record`` maps every top-level key to a variant.

    Lines with duplicate keys in a nested object require ``spark.sql.variant.allowDuplicateKeys``.
    """
    parsed_df = _with_column_barrier(
        lines_df, "parsed", _from_json_sql("map<string, variant>")
    )
    records_df = parsed_df.withColumn("record", F.expr(_RECORD_SQL)).drop("parsed")
    return _with_column_barrier(records_df, "record", _DEDUPLICATE_KEYS_SQL)


def json_type(value: str) -> Column:
    """Return the JSON type name of a variant. Quoted numbers are reported as strings."""
    type_names_sql = "map('ST', 'string', 'BO', 'boolean', 'VO', 'null', 'AR', 'array', 'OB', 'object')"
    return F.expr(
        f"coalesce({type_names_sql}[left(schema_of_variant({value}), 2)], 'number')"
    )


def _wrapper_schema(element_type: str) -> str:
    return f"{_SENTINEL_KEY} array<{element_type}>, broken string"


def _from_json_sql(element_type: str, line_sql: str = "line") -> str:
    wrapped_sql = f"""concat('{{"{_SENTINEL_KEY}":[', {line_sql}, ',{{"{_SENTINEL_KEY}":true}}]}}')"""
    options = _STRICT_JSON_OPTIONS.format(
        depth=_VARIANT_DEPTH if " variant" in element_type else _ANY_DEPTH
    )
    return f"from_json({wrapped_sql}, '{_wrapper_schema(element_type)}', {options})"


def _with_column_barrier(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column via a generator so the optimizer cannot inline it into filters."""
    return df.withColumn(name, F.expr(f"explode(array({expression}))"))
