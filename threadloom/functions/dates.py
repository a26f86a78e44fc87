"""Convert epoch seconds to UTC dates and calendar periods.

Dates are computed with day arithmetic because Spark interprets timestamps in the session time zone.
"""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_EPOCH_DAY_SQL = f"try_cast(floor({{}} / {SECONDS_PER_DAY}) AS int)"
_DATE_SQL = f"date_from_unix_date({_EPOCH_DAY_SQL})"

_TIME_PART_SQL = f"lpad(pmod(seconds, {SECONDS_PER_DAY}) DIV {{}} % 60, 2, '0')"

# Format directives supported by the strftime SQL function.
_PATTERN_FIELDS = {
    "%Y": f"lpad(year({_DATE_SQL.format('seconds')}), 4, '0')",
    "%m": f"lpad(month({_DATE_SQL.format('seconds')}), 2, '0')",
    "%d": f"lpad(day({_DATE_SQL.format('seconds')}), 2, '0')",
    "%H": _TIME_PART_SQL.format(3600),
    "%M": _TIME_PART_SQL.format(60),
    "%S": _TIME_PART_SQL.format(1),
    "%j": f"lpad(dayofyear({_DATE_SQL.format('seconds')}), 3, '0')",
    "%w": f"string(dayofweek({_DATE_SQL.format('seconds')}) - 1)",
    "%W": "lpad((dayofyear({0}) + 6 - weekday({0})) DIV 7, 2, '0')".format(
        _DATE_SQL.format("seconds")
    ),
    "%s": "string(seconds)",
}


def epoch_day(epoch_col: str = "created_utc") -> Column:
    """Return days since 1970-01-01, or null if the value is out of range for a date."""
    return F.expr(_EPOCH_DAY_SQL.format(epoch_col))


def utc_date(epoch_col: str = "created_utc") -> Column:
    return F.expr(_DATE_SQL.format(epoch_col))


def utc_year(epoch_col: str = "created_utc") -> Column:
    """Return the year as an integer. Group by this, then apply ``format_year`` to the result."""
    return F.expr(f"year({_DATE_SQL.format(epoch_col)})")


def utc_month(epoch_col: str = "created_utc") -> Column:
    """Return the month's start date. Group by this, then apply ``format_month`` to the result."""
    return F.expr(f"trunc({_DATE_SQL.format(epoch_col)}, 'month')")


def format_year(year_col: str) -> Column:
    """Format an integer year as ``YYYY``."""
    return F.expr(
        f"IF({year_col} BETWEEN 0 AND 999, lpad({year_col}, 4, '0'), string({year_col}))"
    )


def format_month(date_col: str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.expr(f"left(string({date_col}), length(string({date_col})) - 3)")


def month_bounds(year: int, month: int, time_zone: str = "UTC") -> tuple[int, int]:
    """Return the start and exclusive end of a month in ``time_zone``, as epoch seconds."""
    start = datetime(year, month, 1, tzinfo=ZoneInfo(time_zone))
    end = start.replace(year=year + month // 12, month=month % 12 + 1)
    return int(start.timestamp()), int(end.timestamp())


def register_strftime(spark: SparkSession) -> None:
    """Register the UTC-only SQL function ``strftime('%Y-%m-%d %H:%M:%S', seconds[, 'unixepoch'])``.

    Also supports ``%j`` (day of year), ``%w`` (weekday, Sunday = 0), ``%W`` (week of year, counted
    from the first Monday), ``%s`` (epoch seconds) and ``%%``. Any other directive fails the query.
    """
    # No directive outputs a percent sign, so the unsupported %! is a safe placeholder for %%.
    formatted_sql = "replace(pattern, '%%', '%!')"
    for directive, value_sql in _PATTERN_FIELDS.items():
        formatted_sql = f"replace({formatted_sql}, '{directive}', IF(contains(pattern, '{directive}'), {value_sql}, ''))"
    supported_codes = "".join(directive[1] for directive in _PATTERN_FIELDS)
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION
            strftime(pattern string, seconds bigint, unit string DEFAULT 'unixepoch')
            RETURNS string RETURN CASE
                WHEN contains(regexp_replace(pattern, '%[{supported_codes}%]', ''), '%')
                    THEN raise_error('strftime has an unknown field in ' || pattern)
                WHEN unit != 'unixepoch' THEN raise_error('strftime has no modifier ' || unit)
                WHEN seconds IS NOT NULL THEN replace({formatted_sql}, '%!', '%')
            END""")
