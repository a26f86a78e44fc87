"""Predefined loads, builds and reports over the dumps in a directory of input tables.

Each load writes to a new dataset in the shared scratch space and reads its result from there.
"""

from __future__ import annotations

import math
from contextlib import suppress
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.errors import MissingDump, JobCancelledError
from threadloom.functions.coercion import to_bigint
from threadloom.functions.paths import COMMENTS, KINDS, SUBMISSIONS, dump_kind
from threadloom.ingest import building, loading, promoting, releases, reports
from threadloom.operators.activity import yearly_activity
from threadloom.operators.lookups import lookup_by_keys, filter_by_month
from threadloom.operators.skew import lookup_join
from threadloom.operators.versions import union_with_kind, posts_and_comments
from threadloom.plans.selection import find_missing_dumps
from threadloom.profiles import Field, Profile, known_fields
from threadloom.sources.tables import (
    SCHEMAS,
    read_archives,
    read_lines,
    read_name_list,
    read_release,
    read_submissions,
    read_table,
    table_path,
)
from threadloom.store.dataset import (
    HISTORY_TABLE,
    LEDGER_TABLE,
    QUARANTINE_TABLE,
    Dataset,
)
from threadloom.store.layout import LOOKUP_KEYS, optimize_layout
from threadloom.store.queries import stored_dataset
from threadloom.store.reading import open_forum, read_with_prefixed_id

_LOOKUP_COLUMNS = ("subreddit", "id", "author", "created_utc", "score")

# Example custom profile. ``edited`` is either a boolean flag or the edit timestamp.
ENGAGEMENT = Profile(
    "engagement",
    COMMENTS,
    [
        *known_fields("id", "subreddit", "retrieved_on", "stickied"),
        Field(
            "edited_utc",
            "bigint",
            f"IF({to_bigint('record.edited')} > 1, record.edited, NULL)",
            keys=["edited"],
        ),
        Field(
            "gid_1",
            "bigint",
            "try_variant_get(record.gildings, '$.gid_1')",
            keys=["gildings"],
        ),
        Field(
            "n_awards",
            "bigint",
            "zeroifnull(array_size(try_cast(record.all_awardings AS array<variant>)))",
            keys=["all_awardings"],
        ),
    ],
)


def load_submissions_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all submission dumps with the full profile."""
    return _load(spark, data_dir, SUBMISSIONS, "full")


def load_comments_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all comment dumps with the full profile."""
    return _load(spark, data_dir, COMMENTS, "full")


def load_submissions_thin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all submission dumps with the thin profile: titles, but no post text."""
    return _load(spark, data_dir, SUBMISSIONS, "thin")


def load_comments_thin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all comment dumps with the thin profile: no text."""
    return _load(spark, data_dir, COMMENTS, "thin")


def load_submissions_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all submission dumps with the wide profile, in batches tracked by a ledger."""
    return _load_wide(spark, data_dir, SUBMISSIONS)


def load_comments_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all comment dumps with the wide profile, in batches tracked by a ledger."""
    return _load_wide(spark, data_dir, COMMENTS)


def load_custom_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all comments with the computed and nested columns of ``ENGAGEMENT``."""
    dataset = Dataset.scratch(spark)
    loading.load_dumps(
        dataset, read_lines(spark, data_dir).of_kind(COMMENTS), COMMENTS, ENGAGEMENT
    )
    return dataset.read(COMMENTS)


def load_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the compressed dumps losslessly and return the union of both raw tables."""
    dataset = Dataset.scratch(spark)
    loading.load_raw(dataset, read_archives(spark, data_dir).without_strays())
    return union_with_kind(*(dataset.read(f"raw_{kind}") for kind in KINDS), "*")


def promote_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the compressed dumps raw and promote them to the full profile plus two extra columns."""
    raw = Dataset.scratch(spark)
    typed = Dataset.scratch(spark)
    extra_columns = ("subreddit_id", "retrieved_on")
    loading.load_raw(raw, read_archives(spark, data_dir).without_strays())
    promoting.promote_raw(raw, typed, "full", known_fields(*extra_columns))
    return posts_and_comments(*open_forum(typed), *extra_columns)


def load_into_prepared_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two deliveries to layout-optimized tables and run every lookup type after each.

    Loads are append-only, so each row is searched once and matches carry forward to later loads.
    """
    dataset = stored_dataset(spark, data_dir)
    dumps = read_lines(spark, data_dir)
    results = []
    lookups = dict.fromkeys(LOOKUP_KEYS, read_table(spark, data_dir, "wanted_ids"))
    lookups["author"] = read_table(spark, data_dir, "study_authors").selectExpr(
        "author AS id"
    )
    optimize_layout(dataset)
    prev_snapshot = None
    is_main = F.col("file").startswith("dumps/main/")
    for load_no, delivery_filter in enumerate((is_main, ~is_main), 1):
        for kind in KINDS:
            loading.load_dumps(
                dataset, dumps.where(delivery_filter).of_kind(kind), kind
            )
        optimize_layout(dataset)
        for kind, df in zip(KINDS, open_forum(dataset, since=prev_snapshot)):
            key_matches = lookup_by_keys(
                df, {key: lookups[key] for key in lookups if key in df.columns}
            )
            month_matches = filter_by_month(df, "harbor_talk", 2020, 10).withColumn(
                "access", F.lit("month")
            )
            labels = f"{load_no}L AS load_no", "access", f"'{kind}' AS kind"
            results.append(
                key_matches.union(month_matches).selectExpr(*labels, *_LOOKUP_COLUMNS)
            )
        prev_snapshot = dataset.snapshot()
    load_numbers = F.explode(F.sequence("load_no", F.lit(load_no)))
    return reduce(DataFrame.union, results).withColumn("load_no", load_numbers)


def load_list_in_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load comments for the ``broad`` list in three shards and aggregate by shard and subreddit."""
    dumps, names = read_release(spark, data_dir), read_name_list(
        spark, data_dir, "broad"
    )
    missing = {name for name, _ in find_missing_dumps(dumps, names, [COMMENTS])}
    names = [name for name in names if name not in missing]
    dataset, shard_dfs = Dataset.scratch(spark), []
    for shard in range(3):
        result = loading.load_communities(
            dataset, dumps, names, COMMENTS, part=f"{shard}::3"
        )
        shard_dfs.append(
            result.records.read().withColumn("shard", F.lit(shard).cast("bigint"))
        )
    return (
        reduce(DataFrame.union, shard_dfs)
        .groupBy("shard", "subreddit")
        .agg(F.count("*").alias("n_rows"), F.try_sum("score").alias("score_sum"))
    )


def load_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two incremental loads from the ``loaded_files`` ledger and report each dump's status."""
    dumps = read_release(spark, data_dir)
    dataset = Dataset.scratch(spark)
    txn = dataset.change()
    txn.adopt(
        LEDGER_TABLE, table_path(data_dir, "loaded_files"), SCHEMAS["loaded_files"]
    )
    txn.commit()
    runs = [loading.load_in_batches(dataset, dumps) for _ in range(2)]
    sources = [
        (dumps.files, "listing"),
        (txn.read(LEDGER_TABLE), "earlier ledger"),
        (dataset.read(LEDGER_TABLE), "ledger"),
        *((batch.records.read(), "row") for run in runs for batch in run.batches),
    ]
    tagged_dfs = (
        df.select("file", F.lit(source).alias("place")) for df, source in sources
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("file", dump_kind().alias("kind"))
        .agg(
            F.expr(
                "IF(bool_or(place = 'earlier ledger'), 'skipped', 'loaded') AS status"
            ),
            F.expr("count_if(place = 'row') AS n_rows"),
            F.expr("count_if(place = 'ledger') AS n_ledger"),
            F.expr("bool_or(place = 'listing') AS listed"),
        )
        .where("listed")
        .drop("listed")
    )


def load_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a batched load before its second commit, resume it and return both tables."""
    dumps = read_release(spark, data_dir)
    dataset = Dataset.scratch(spark)
    batch_sizes = {kind: max(1, math.ceil(dumps.count(kind) / 2)) for kind in KINDS}
    batch_counter = count(1)

    def stop_at_second_batch(batch: loading.Load) -> None:
        if next(batch_counter) == 2:
            raise JobCancelledError(
                f"{batch.n_rows} rows are written but not committed"
            )

    with suppress(JobCancelledError):
        loading.load_in_batches(
            dataset, dumps, batch_sizes, before_commit=stop_at_second_batch
        )
    reopened = Dataset(spark, dataset.path)
    loading.load_in_batches(reopened, dumps, batch_sizes)
    tables = map(reopened.read, KINDS)
    return union_with_kind(*tables, "subreddit", "id", "author", "created_utc", "score")


def record_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three loads, the last a repeat of the second, and return the dataset's history."""
    dumps = read_release(spark, data_dir)
    dataset = Dataset.scratch(spark)
    extra_comments = ["dumps/extra/*/*_comments.zst", "--comments"]
    for arguments in (["dumps/*/*/*_submissions.zst"], extra_comments, extra_comments):
        kind = COMMENTS if "--comments" in arguments else SUBMISSIONS
        loading.load_dumps(
            dataset, dumps.matching(arguments[0]), kind, arguments=arguments
        )
    return dataset.read(HISTORY_TABLE).select("run_no", "time", "command", "table_rows")


def build_study_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish a dataset for the ``study`` communities and count their rows per year."""
    dataset = Dataset.scratch(spark)
    names = read_name_list(spark, data_dir, "study")
    building.build_study_dataset(dataset, read_release(spark, data_dir), names)
    df = union_with_kind(*open_forum(dataset), "subreddit", "author", "created_utc")
    return yearly_activity(df, "kind").withColumnRenamed("n_posts", "n_rows")


def build_thin_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a thin dataset, simulate a failed rebuild audit and summarize the published data."""
    dumps = read_release(spark, data_dir)
    dataset = Dataset.scratch(spark)
    building.build_dataset(dataset, dumps, "thin")

    def fail_audit(staged: Dataset) -> None:
        raise JobCancelledError(f"the rebuild of {staged.path} lacks the main delivery")

    with suppress(JobCancelledError, MissingDump):
        extra_dumps = dumps.where(F.col("file").startswith("dumps/extra/"))
        building.build_dataset(dataset, extra_dumps, "thin", audit=fail_audit)
    return (
        union_with_kind(*open_forum(dataset), "subreddit", "created_utc", "score")
        .groupBy("kind", "subreddit")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("created_utc").alias("first_utc"),
            F.max("created_utc").alias("last_utc"),
            F.try_sum("score").alias("score_sum"),
        )
    )


def build_full_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish a full dataset from the compressed dumps, and return both its tables."""
    dataset = Dataset.scratch(spark)
    building.build_dataset(dataset, read_archives(spark, data_dir).without_strays())
    return posts_and_comments(*open_forum(dataset))


def build_wide_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish a wide dataset, and count the comments per submission.

    The wide profile stores unprefixed ids, so the prefix is added to form the ``link_id`` join key.
    """
    dataset = Dataset.scratch(spark)
    building.build_dataset(
        dataset, read_release(spark, data_dir), "wide", batch_size=1000
    )
    published = dataset.snapshot()
    comment_counts = published.read(COMMENTS).groupBy("link_id").count()
    posts = read_with_prefixed_id(published, SUBMISSIONS, as_column="link_id")
    posts = posts.select("subreddit", "id", "subreddit_id", "domain", "link_id")
    return lookup_join(posts, comment_counts, "link_id", "left").select(
        *posts.columns[:-1], F.zeroifnull("count").alias("n_comment_rows")
    )


def upsert_new_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the release's comments into a dataset of stored comments and return the table."""
    dataset = stored_dataset(spark, data_dir, [COMMENTS])
    releases.upsert_release(
        dataset, read_lines(spark, data_dir).of_kind(COMMENTS), COMMENTS
    )
    return dataset.read(COMMENTS)


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the release's submissions as new, changed or unchanged against the stored ones."""
    lines = read_lines(spark, data_dir).of_kind(SUBMISSIONS).lines()
    return releases.diff_release(read_submissions(spark, data_dir), lines)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines from all files and return the quarantine table."""
    dataset = Dataset.scratch(spark)
    loading.quarantine_bad_lines(dataset, read_lines(spark, data_dir).lines())
    return dataset.read(QUARANTINE_TABLE)


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report byte, line and bad line counts for each listed dump, with totals."""
    return reports.ingest_report(read_release(spark, data_dir))


def misfiled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose community does not match their dump file."""
    return reports.misfiled_records(read_lines(spark, data_dir))


def field_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, successful casts and failed casts for each typed field."""
    return reports.coercion_report(read_lines(spark, data_dir))


def dump_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and value types found in the dumps, by year."""
    return reports.key_census(read_lines(spark, data_dir))


def _load(spark: SparkSession, data_dir: str, kind: str, profile: str) -> DataFrame:
    dataset = Dataset.scratch(spark)
    loading.load_dumps(
        dataset, read_release(spark, data_dir).of_kind(kind), kind, profile
    )
    return dataset.read(kind)


def _load_wide(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    dataset = Dataset.scratch(spark)
    loading.load_in_batches(dataset, read_release(spark, data_dir).of_kind(kind))
    return dataset.read(kind)
