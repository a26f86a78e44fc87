"""Pre-load data quality reports for a release: invalid lines, unexpected values and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.functions.coercion import to_bigint, to_boolean
from threadloom.functions.dates import utc_year, format_year
from threadloom.functions.jsonl import EXACT_TEXT, TEXT, json_type, with_all_keys
from threadloom.functions.paths import COMMENTS, SUBMISSIONS, dump_community, dump_kind
from threadloom.ingest.records import validate_lines
from threadloom.profiles import KEY_TYPES
from threadloom.runtime import Saved, rebind_to_session, clone_session
from threadloom.sources.dumps import Dumps

TOTAL = "(total)"

# Keys included in the type coercion report.
TYPED_KEYS = {
    SUBMISSIONS: (
        "created_utc",
        "score",
        "num_comments",
        "is_self",
        "hidden",
        "over_18",
    ),
    COMMENTS: ("created_utc", "score", "controversiality", "gilded", "score_hidden"),
}


def ingest_report(dumps: Dumps) -> DataFrame:
    """Report compressed size, line count and invalid line count per file, plus a ``(total)`` row."""
    lines_df = validate_lines(dumps.lines().where("line_no IS NOT NULL"))
    metrics_df = (
        lines_df.selectExpr(
            "file", "0L AS size_bytes", "1 AS n_lines", "nvl2(reason, 1, 0) AS n_bad"
        )
        .union(dumps.files.selectExpr("file", "size_bytes", "0", "0"))
        .withColumn("file", F.explode(F.array("file", F.lit(TOTAL))))
        .union(lines_df.sparkSession.sql(f"SELECT '{TOTAL}', 0, 0, 0"))
    )
    return metrics_df.groupBy("file").agg(
        *(F.sum(name).alias(name) for name in metrics_df.columns[1:])
    )


def misfiled_records(dumps: Dumps) -> DataFrame:
    """Count the records in each file whose subreddit differs from the one in the file name.

    Subreddits are selected by file name but stored by record value. A dataset of selected
    subreddits therefore includes these records based on ``file_subreddit``, not ``subreddit``.
    """
    parsed_df = validate_lines(dumps.without_strays().lines(), {"subreddit": TEXT})
    return (
        parsed_df.where("reason IS NULL")
        .select(
            "file",
            dump_community().alias("file_subreddit"),
            "record.subreddit",
            "line_no",
        )
        .where("subreddit != file_subreddit")
        .groupBy("file", "file_subreddit", "subreddit")
        .agg(F.count("*").alias("n_records"), F.min("line_no").alias("first_line_no"))
    )


def coercion_report(dumps: Dumps) -> DataFrame:
    """Count the values that are missing, converted or coerced to null, per kind and typed field."""
    field_names = dict.fromkeys(key for keys in TYPED_KEYS.values() for key in keys)
    boolean_fields = tuple(key for key in field_names if KEY_TYPES[key] == "boolean")
    key_modes = {
        key: TEXT if key in boolean_fields else EXACT_TEXT for key in field_names
    }
    valid_df = validate_lines(dumps.without_strays().lines(), key_modes).where(
        "reason IS NULL"
    )
    map_exprs = {
        kind: "map(" + ", ".join(f"'{key}', record.{key}" for key in keys) + ")"
        for kind, keys in TYPED_KEYS.items()
    }
    fields_expr = (
        f"IF(kind = '{COMMENTS}', {map_exprs[COMMENTS]}, {map_exprs[SUBMISSIONS]})"
    )
    values_df = valid_df.select(dump_kind().alias("kind"), "record").selectExpr(
        "kind", f"explode({fields_expr}) AS (field, text)"
    )
    cast_expr = f"IF(field IN {boolean_fields}, bigint({to_boolean('text')}), {to_bigint('text')})"
    return (
        values_df.withColumn("value", F.expr(cast_expr))
        .groupBy("kind", "field")
        .agg(
            F.count_if(F.isnull("text")).alias("n_missing"),
            F.count("value").alias("n_converted"),
            (F.count("text") - F.count("value")).alias("n_lost"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def key_census(dumps: Dumps) -> DataFrame:
    """Report the count and share of records by top-level key and JSON type, per kind and year."""
    lines_df = dumps.without_strays().lines()
    lenient_session = clone_session(
        lines_df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": True}
    )
    parsed_df = with_all_keys(rebind_to_session(lines_df, lenient_session))
    valid_df = parsed_df.where(
        "NOT is_variant_null(record.id) AND record.id IS NOT NULL"
    ).select(
        dump_kind().alias("kind"),
        F.expr(f"{to_bigint('record.created_utc')} AS time"),
        "record",
    )
    saved_counts = Saved(
        valid_df.withColumn("year", utc_year("time"))
        .select("kind", "year", F.explode("record").alias("field", "value"))
        .groupBy("kind", "year", "field", json_type("value").alias("json_type"))
        .agg(F.count("*").alias("n_records"))
    )
    counts_df = saved_counts.read_in(lines_df.sparkSession).withColumn(
        "cohort", F.struct("kind", "year")
    )
    # Every record has exactly one id, so the id count equals the record count.
    totals_df = (
        counts_df.where("field = 'id'")
        .groupBy("cohort")
        .agg(F.sum("n_records").alias("n_all"))
    )
    return counts_df.join(totals_df, "cohort").select(
        "kind",
        format_year("year").alias("year"),
        "field",
        "json_type",
        "n_records",
        F.expr("n_records / n_all AS share"),
    )
