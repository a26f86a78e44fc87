"""Coerce loosely typed JSON values to column types. Values that cannot be cast become null.

Each function takes and returns a Spark SQL string, so it can be used in a ``Field``'s expression.
"""

from __future__ import annotations


def to_bigint(value: str) -> str:
    """Cast 64-bit integers (including decimal and scientific notation) to bigint.

    Values may be quoted or unquoted. true and false map to 1 and 0.
    """
    string_sql = f"try_cast({value} AS string)"
    decimal_sql = f"try_cast({string_sql} AS decimal(38, 19))"
    return rf"""CASE
        WHEN {string_sql} RLIKE r'^-?[0-9]+(\.0+)?\z'
            THEN try_cast(substring_index({string_sql}, '.', 1) AS bigint)
        WHEN {string_sql} = 'true' THEN 1
        WHEN {string_sql} = 'false' THEN 0
        WHEN {string_sql} RLIKE r'^-?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+\z'
            AND {decimal_sql} % 1 = 0 AND ({decimal_sql} != 0 OR try_cast({string_sql} AS double) = 0)
            THEN try_cast({decimal_sql} AS bigint)
    END"""


def to_boolean(value: str) -> str:
    """Cast true, false, 1 and 0, quoted or unquoted, to boolean."""
    string_sql = f"try_cast({value} AS string)"
    return f"""CASE
        WHEN {string_sql} IN ('true', '1') THEN true
        WHEN {string_sql} IN ('false', '0') THEN false
    END"""


def coerce(value: str, sql_type: str) -> str:
    if sql_type.lower() in ("bigint", "long"):
        return to_bigint(value)
    if sql_type.lower() == "boolean":
        return to_boolean(value)
    return f"try_cast({value} AS {sql_type})"
