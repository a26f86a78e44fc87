"""Validate raw JSON lines and parse them into typed records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.functions.coercion import coerce
from threadloom.functions.jsonl import EXACT_TEXT, TEXT, TYPED, with_json_record
from threadloom.profiles import ID_PREFIXES, Field, Profile
from threadloom.store.dataset import DAMAGED_ARCHIVES_TABLE, QUARANTINE_TABLE

# Columns of each table that stores rejected input.
REJECT_COLUMNS = {
    QUARANTINE_TABLE: ("file", "line_no", "line", "reason"),
    DAMAGED_ARCHIVES_TABLE: ("file", "reason"),
}


def validate_lines(
    lines_df: DataFrame,
    key_modes: Mapping[str, int] | None = None,
    require_id: bool = True,
) -> DataFrame:
    """Add a ``record`` struct (``id`` plus the given keys) and a rejection ``reason``.

    The reason is ``blank``, ``malformed`` (not exactly one JSON object), ``missing_id``, or null
    for valid lines. A ``fault`` reported during decompression takes precedence.
    """
    fault_expr = "fault" if "fault" in lines_df.columns else "NULL"
    reason_expr = rf"""CASE
        WHEN {fault_expr} IS NOT NULL THEN {fault_expr}
        WHEN record IS NULL THEN IF(line RLIKE r'[^ \t\r]', 'malformed', 'blank')
        WHEN {require_id} AND record.id IS NULL THEN 'missing_id'
    END"""
    parsed_df = with_json_record(lines_df, {**(key_modes or {}), "id": TEXT})
    return parsed_df.withColumn("reason", F.expr(reason_expr))


def parse_lines(lines_df: DataFrame, profile: Profile) -> DataFrame:
    """Parse each line into the profile's columns, followed by file, line_no, line, reason, target.

    ``target`` is the destination table: the profile's table, ``quarantine`` for an invalid line,
    or ``damaged_archives``. ``line`` is populated only for invalid lines.
    """
    key_modes: dict[str, int] = {}
    for field in profile.fields:
        is_string_or_boolean = field.type in ("string", "boolean")
        parse_mode = (
            TYPED if field.expression else TEXT if is_string_or_boolean else EXACT_TEXT
        )
        key_modes |= {
            key: max(parse_mode, key_modes.get(key, TEXT)) for key in field.keys
        }
    target_expr = f"""CASE
        WHEN reason IS NULL THEN '{profile.table}'
        WHEN line_no IS NULL THEN '{DAMAGED_ARCHIVES_TABLE}'
        ELSE '{QUARANTINE_TABLE}'
    END AS target"""
    return validate_lines(lines_df, key_modes, profile.prefixed_ids).selectExpr(
        *(
            f"{_field_to_sql(field, profile)} AS `{field.name}`"
            for field in profile.fields
        ),
        "file",
        "line_no",
        "IF(reason IS NULL, NULL, line) AS line",
        "reason",
        target_expr,
    )


def read_records(lines_df: DataFrame, profile: Profile) -> DataFrame:
    """Return valid lines as typed rows with ``file`` and ``line_no``, without writing anything."""
    return (
        parse_lines(lines_df, profile)
        .where("reason IS NULL")
        .drop("line", "reason", "target")
    )


def _field_to_sql(field: Field, profile: Profile) -> str:
    if field.expression is not None:
        return coerce(field.expression, field.type)
    value_expr = coerce(f"record.`{field.keys[0]}`", field.type)
    if field.name == "id" and profile.prefixed_ids:
        return f"'{ID_PREFIXES[profile.kind]}' || {value_expr}"
    return value_expr
