"""Convert messages that quote each other into chat transcripts. Everything runs in the JVM.

Mail and forum archives often lack reply links, and each message repeats earlier ones as ``>``
quotes. The quotes identify the parent message, but must be removed to avoid duplicate training data:

1. Parse lines into blocks with the same quote level, and blocks into sentences. Normalise and
   hash the sentences so that rewrapped or trimmed quotes still match.
2. Join each quoted sentence to the latest earlier message that contains it unquoted.
3. Choose the most quoted message at the shallowest matched quote level as the parent.
4. Sort the reply trees in preorder and render them without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadloom.graph.tours import compute_preorder
from threadloom.llm.corpus import let
from threadloom.runtime import Saved

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_MARKS = r"^[ \t]*+>[> \t]*+"
# Matches mail client attribution lines ("... wrote:") in English, German, French and Spanish.
_ATTRIBUTION = (
    r"(?md)^.*\b(?:wrote|writes|schrieb|a écrit|escribió) ?:[ \t]*+\n(?=\s*+>)"
)
# Limit each per-passage sort to a band of 2 ** _BAND_BITS consecutive messages.
_BAND_BITS = 14


def link_quotations(messages: DataFrame) -> DataFrame:
    """Link each message (thread_id, sent, role, text) to its parent and strip its quotes.

    Quotes are matched against messages with an earlier ``sent`` in the same ``thread_id``, which
    may be a topic or a whole mailing list. Returns the four input columns with quotes removed from
    ``text``, plus ``message_no``, ``reply_to`` (the parent's number), ``conversation`` (the root's
    number), ``depth`` and ``turn`` (the preorder position). A message with no matched quote starts
    a new conversation.

    Input rows are deduplicated. Null thread IDs form one thread, a null ``sent`` sorts first, and
    ties are broken by role and a hash of the text. Null text is treated as empty; empty and
    quote-only messages are retained with empty text.
    """
    numbered_df = Saved(_assign_message_numbers(messages)).rows
    lines = _parse_lines(F.col("text"))
    passages = Saved(
        numbered_df.select(
            "thread_id", "message_no", F.inline(let(lines, _hash_passages))
        )
    )
    parents_df = _choose_parents(_find_quote_sources(passages.rows))
    forest_df = Saved(
        numbered_df.select("message_no").join(parents_df, "message_no", "left")
    ).rows
    passages.release()
    preorder_df = compute_preorder(forest_df.toDF("id", "parent"), ["id"]).selectExpr(
        "id AS message_no", "root AS conversation", "depth", "position AS turn"
    )
    unquoted_df = numbered_df.withColumn("text", _unquoted_text(lines))
    return unquoted_df.join(forest_df, "message_no").join(preorder_df, "message_no")


def format_conversations(
    linked_df: DataFrame, template: str = CHAT_TEMPLATE, turns_per_part: int = 64
) -> DataFrame:
    """Render the result of ``link_quotations`` as one chat transcript per conversation.

    Conversations longer than ``turns_per_part`` are split into rows numbered by ``part``. Each row
    has the ordered ``messages`` and a ``chat`` string, built by formatting ``template`` with each
    role and text. A null role is rendered as ``unknown``.
    """
    fields = ["turn", "message_no", "reply_to", "depth", "sent", "role", "text"]
    part = F.expr(f"turn DIV {turns_per_part}").alias("part")
    parts_df = linked_df.groupBy("thread_id", "conversation", part).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("messages")
    )

    def format_message(message: Column) -> Column:
        return F.format_string(
            template, F.coalesce(message.role, F.lit("unknown")), message.text
        )

    return parts_df.withColumn(
        "chat", F.array_join(F.transform("messages", format_message), "")
    )


def _assign_message_numbers(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and assign numbers that increase chronologically within each thread."""
    df = messages.select(
        "thread_id", "sent", "role", F.coalesce("text", F.lit("")).alias("text")
    )
    sort_cols = ["thread_id", "sent", "role", "digest"]
    return (
        df.distinct()
        .withColumn("digest", F.xxhash64("text"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(*df.columns, F.monotonically_increasing_id().alias("message_no"))
    )


def _parse_lines(text: Column) -> Column:
    """Parse text into an array of (level, body) structs, dropping attribution lines."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(F.regexp_extract(line, _QUOTE_MARKS, 0), F.lit(">"))
        body = F.regexp_replace(line, _QUOTE_MARKS, "")
        return F.struct(level.alias("level"), body.alias("body"))

    cleaned = F.regexp_replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), _ATTRIBUTION, ""
    )
    return F.transform(F.split(cleaned, "\n"), parse_line)


def _unquoted_text(lines: Column) -> Column:
    """Join the unquoted lines, replacing each quote between them with one blank line."""
    joined = F.array_join(
        F.transform(lines, lambda x: F.when(x.level == 0, x.body)), "\n", ""
    )
    return F.btrim(F.regexp_replace(joined, r"\n{3,}", "\n\n"), F.lit(" \t\n"))


def _hash_passages(lines: Column) -> Column:
    """Return an array of (level, passage, weight): each sentence's quote level, hash and length."""

    def prepend_separator(line: Column, i: Column) -> Column:
        same_block = (F.get(lines, i - 1).level == line.level) & line.body.rlike(r"\S")
        separator = F.when(same_block, " ").otherwise(
            F.concat(F.lit("\n"), line.level, F.lit(":"))
        )
        return F.concat(separator, line.body)

    def hash_sentences(block: Column) -> Column:
        def build_passage(sentence: Column) -> Column:
            level = block[0].cast("int").alias("level")
            return F.struct(
                level,
                F.xxhash64(sentence).alias("passage"),
                F.length(sentence).alias("weight"),
            )

        delimited = F.regexp_replace(F.lower(block[1]), r"[.!?。！？]", "\n")
        sentences = F.split(F.regexp_replace(delimited, r"[\p{P}\h]++", ""), "\n")
        return F.transform(F.array_remove(sentences, ""), build_passage)

    blocks = F.array_remove(
        F.split(F.array_join(F.transform(lines, prepend_separator), ""), "\n"), ""
    )
    parsed_blocks = F.transform(blocks, lambda block: F.split(block, ":", 2))
    return F.flatten(F.transform(parsed_blocks, hash_sentences))


def _find_quote_sources(passages: DataFrame) -> DataFrame:
    """Match each quoted passage to ``original``, the latest earlier message that has it unquoted.

    Passage keys are skewed: a greeting may appear in a third of all messages. The window is
    therefore partitioned by band, and only the latest source from earlier bands is carried forward.
    """
    banded_df = passages.withColumns(
        {
            "key": F.struct("thread_id", "passage"),
            "band": F.shiftright("message_no", _BAND_BITS),
            "author": F.expr("IF(level = 0, message_no, NULL)"),
        }
    )

    def get_previous_source(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.max("author").over(window.rangeBetween(Window.unboundedPreceding, -1))

    prior_sources_df = (
        banded_df.groupBy("key", "band")
        .agg(F.max("author").alias("author"))
        .select("key", "band", get_previous_source("band", "key").alias("carried"))
        .where("carried IS NOT NULL")
    )
    original = F.coalesce(
        get_previous_source("message_no", "key", "band"), "carried"
    ).alias("original")
    joined_df = banded_df.join(prior_sources_df, ["key", "band"], "left")
    quotes_df = joined_df.select("message_no", "level", "weight", original)
    return quotes_df.where("level > 0 AND original IS NOT NULL")


def _choose_parents(quotes_df: DataFrame) -> DataFrame:
    weights_df = quotes_df.groupBy("message_no", "level", "original").agg(
        F.sum("weight").alias("weight")
    )
    best_match = F.max(F.struct(-F.col("level"), "weight", "original"))
    return weights_df.groupBy("message_no").agg(best_match.original.alias("reply_to"))
