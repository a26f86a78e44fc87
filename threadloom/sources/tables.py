"""Input tables for the predefined queries, each a file or folder at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadloom.functions.paths import COMMENTS, SUBMISSIONS
from threadloom.profiles import get_profile
from threadloom.sources.dumps import ArchiveTable, LineTable

SCHEMAS = {
    "forum_submissions": get_profile("full", SUBMISSIONS).ddl,
    "forum_comments": get_profile("full", COMMENTS).ddl,
    "dump_files": "file string, size_bytes bigint, modified_utc bigint",
    "dump_lines": "file string, line_no bigint, line string",
    "dump_archives": "file string, modified_utc bigint, payload binary",
    "loaded_files": "file string, load_time bigint",
    "community_lists": "list_name string, list_text string",
    "month_requests": (
        "request_id bigint, subreddit string, req_year int, req_month int, utc_offset_min int"
    ),
    "study_authors": "author string, subreddit string",
    "wanted_ids": "id string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_submissions")


def read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_comments")


def read_forum(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the submissions and comments tables."""
    return read_submissions(spark, data_dir), read_comments(spark, data_dir)


def read_name_list(spark: SparkSession, data_dir: str, list_name: str) -> list[str]:
    """Return the distinct names in a whitespace-delimited community list, preserving order."""
    lists_df = read_table(spark, data_dir, "community_lists")
    row = lists_df.where(lists_df.list_name == list_name).first()
    return list(dict.fromkeys(row.list_text.split())) if row else []


def read_release(spark: SparkSession, data_dir: str) -> LineTable:
    """Read ``dump_lines`` for the dumps listed in ``dump_files``, excluding unrecognized files."""
    lines_df, files_df = (
        read_table(spark, data_dir, name) for name in ("dump_lines", "dump_files")
    )
    return LineTable(lines_df, files_df).without_strays()


def read_lines(spark: SparkSession, data_dir: str) -> LineTable:
    """Read ``dump_lines`` for all files, including those not listed in ``dump_files``."""
    return LineTable(read_table(spark, data_dir, "dump_lines"))


def read_archives(spark: SparkSession, data_dir: str) -> ArchiveTable:
    return ArchiveTable(read_table(spark, data_dir, "dump_archives"))
