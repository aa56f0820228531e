"""Build chats from messages that quote each other, using only built-in Spark functions.

Lines that start with ``>`` are quoted, with one nesting level per marker. Both quoted and unquoted
text are split into lines and sentences, each hashed ignoring case, whitespace and punctuation.
A quote therefore matches its source even if it is partial or rewrapped. The resulting reply links
form threads. A conversation short enough for one chat is sorted into reading order within a single
row. A longer one gets the same order by pointer doubling, and is never collected in one task.

Texts are parsed in the scan stage. Linking shuffles only keys and hashes, so quoted text is never
shuffled, and the bodies of a short conversation are shuffled only once from input to chat.
"""

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_union,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    format_string,
    get,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from pedalcast.llm.dataflow import (
    Materializer,
    bind_once,
    broadcast_if_small,
    numbered,
    scratch_tables,
)
from pedalcast.runtime import with_columns_evaluated_once, new_run_dir
from pedalcast.sources.tables import save_table

MIN_PASSAGE_CHARS = 12
MESSAGES_PER_CHAT = 64
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"

_QUOTE_PREFIX_PATTERN = r"^[ \t]*>[> \t]*"
# The attribution line that email clients insert before a quote.
_ATTRIBUTION_PATTERN = r"(?md)^[^\n]{0,200}\bwrote:[ \t]*\n(?=\s*>)"
_SENTENCE_END_PATTERN = r"[.!?\n](?:(?<!\n)\s|\s*\n)"
_IGNORED_CHARS_PATTERN = r"[^\p{L}\p{N}\n\r]+"
_SYMBOL_LINE_PATTERN = r"(?md)^[^\p{L}\p{N}\n]+$"
_THREAD_COLUMNS = (
    "key.turn",
    "key.role",
    "body",
    "quote_level",
    "parent_turn",
    "reply_depth",
    "position",
)


def build_chats(
    messages: DataFrame,
    template: str = CHAT_TEMPLATE,
    messages_per_chat: int = MESSAGES_PER_CHAT,
    min_passage_chars: int = MIN_PASSAGE_CHARS,
) -> DataFrame:
    """Thread messages and format them as chats.

    Equivalent to :func:`thread_messages` followed by :func:`format_chats`, with the same handling
    of nulls and duplicates. Short conversations are formatted in the partition where they were
    sorted, which avoids a shuffle of their bodies.
    """
    threaded_dfs = _build_threads(messages, min_passage_chars, messages_per_chat)
    chat_dfs = (format_chats(df, template, messages_per_chat) for df in threaded_dfs)
    return functools.reduce(DataFrame.union, chat_dfs)


def thread_messages(
    messages: DataFrame,
    min_passage_chars: int = MIN_PASSAGE_CHARS,
    *,
    messages_per_row: int = MESSAGES_PER_CHAT,
) -> DataFrame:
    """Link messages (``conv_id``, ``turn``, ``role``, ``text``) into reply threads.

    Each message is returned with its ``body`` (quotes removed), its maximum ``quote_level``, the
    ``parent_turn`` it replies to, its ``reply_depth``, and its zero-based ``position`` in reading
    order: depth-first, with each message followed by its replies, earliest first.

    The source of a passage is the first message in the conversation that contains it unquoted.
    A message's parent is an earlier source of its shallowest quote; if there are several, the most
    quoted one is chosen, with ties going to the latest. A passage with fewer than
    ``min_passage_chars`` alphanumeric characters creates a link only if exactly one earlier message
    contains it. Deeper quotes never create links, since they are what the parent quoted. A message
    without a parent starts a thread.

    Null text is treated as empty, and texts are never truncated. Messages with a null ``conv_id``
    form one conversation. Null turns sort last, equal turns are ordered by role and then by text
    hash, and duplicate rows count once. Other columns are ignored. ``messages_per_row`` limits how
    many messages are collected into one row, and does not affect the result.
    """
    threaded_dfs = _build_threads(messages, min_passage_chars, messages_per_row)
    return functools.reduce(DataFrame.union, threaded_dfs)


def format_chats(
    threaded: DataFrame,
    template: str = CHAT_TEMPLATE,
    messages_per_chat: int = MESSAGES_PER_CHAT,
) -> DataFrame:
    """Format threaded messages as one chat per ``conv_id`` and ``part``.

    Each row has the ``messages`` in reading order and a ``text`` that concatenates them, each
    rendered by filling the template with its role and body. Long conversations are split into
    multiple parts. A message with an empty body is listed in ``messages`` but omitted from ``text``.
    """
    message = struct("position", "turn", "parent_turn", "reply_depth", "role", "body")
    part = floor(col("position") / messages_per_chat).alias("part")
    sorted_messages = sort_array(collect_list(message)).alias("messages")

    def render_message(msg: Column) -> Column:
        role = coalesce(msg["role"], lit(UNKNOWN_ROLE))
        return when(msg["body"] != "", format_string(template, role, msg["body"]))

    chats = threaded.groupBy("conv_id", part).agg(sorted_messages)
    return chats.withColumn(
        "text", array_join(transform("messages", render_message), "")
    )


def _build_threads(
    messages: DataFrame, min_passage_chars: int, messages_per_row: int
) -> list[DataFrame]:
    """Return one threaded DataFrame for short conversations, and one for long ones if any exist."""
    run_dir = new_run_dir(messages.sparkSession, "threads")
    keyed = messages.select("conv_id", "turn", "role", "text").fillna({"text": ""})
    keyed = keyed.select(_message_key().alias("key"), "text")
    parsed = save_table(_parse_messages(keyed), f"{run_dir}/messages")
    parsed = parsed.withColumn("conversation", struct("key.conv_id"))
    long_convs = (
        parsed.groupBy("conversation").count().filter(col("count") > messages_per_row)
    )
    long_convs = save_table(long_convs.select("conversation"), f"{run_dir}/long")
    if long_convs.isEmpty():
        return [_thread_short_conversations(parsed, min_passage_chars)]
    long_convs = broadcast_if_small(long_convs)
    short_df, long_df = (
        parsed.join(long_convs, "conversation", how) for how in ("anti", "semi")
    )
    return [
        _thread_short_conversations(short_df, min_passage_chars),
        _thread_long_conversations(long_df, min_passage_chars, f"{run_dir}/places"),
    ]


def _thread_short_conversations(parsed: DataFrame, min_passage_chars: int) -> DataFrame:
    """Thread conversations of bounded length. A message's *path* lists the indices of its ancestors
    followed by its own, so sorting by path gives the reading order."""

    def append_path(acc: Column, message: Column) -> Column:
        parent_index = array_position("keys", message["parent"]).cast("int") - 1
        path = array_append(coalesce(get(acc, parent_index), array()), size(acc))
        return array_append(acc, path)

    rows = parsed.select("key", "body", "quote_level")
    rows = rows.unionByName(
        _find_parent_candidates(parsed, min_passage_chars), allowMissingColumns=True
    )
    partitioned = rows.select("key.conv_id", "*").repartition("conv_id")
    content_aggs = [F.max(name).alias(name) for name in ("body", "quote_level")]
    linked = partitioned.groupBy("conv_id", "key").agg(_best_parent(), *content_aggs)
    sorted_messages = sort_array(
        collect_list(struct("key", "parent", "body", "quote_level"))
    )
    conversations = linked.groupBy("conv_id").agg(sorted_messages.alias("message"))
    paths = aggregate("message", array().cast("array<array<int>>"), append_path)
    traversal = sort_array(arrays_zip(paths.alias("path"), "message"))
    steps = with_columns_evaluated_once(conversations, {"keys": col("message.key")})
    steps = steps.select("conv_id", posexplode(traversal).alias("position", "step"))
    return steps.select(
        "conv_id",
        "step.message.*",
        col("step.message.parent.turn").alias("parent_turn"),
        (size("step.path") - 1).cast("bigint").alias("reply_depth"),
        col("position").cast("bigint"),
    ).select("conv_id", *_THREAD_COLUMNS)


def _thread_long_conversations(
    parsed: DataFrame, min_passage_chars: int, positions_path: str
) -> DataFrame:
    """Thread conversations of any length by ordering only the keys, then joining the bodies back."""
    candidates = _find_parent_candidates(parsed, min_passage_chars)
    keys_and_candidates = parsed.select("key").unionByName(
        candidates, allowMissingColumns=True
    )
    linked = keys_and_candidates.groupBy("key").agg(_best_parent())
    replies = numbered(linked, ["key.conv_id", "parent", "key"], "id")
    with scratch_tables(parsed.sparkSession) as materialize:
        links = replies.select("id", "key", col("parent.turn").alias("parent_turn"))
        positions = links.join(_compute_reading_order(replies, materialize), "id").drop(
            "id"
        )
        positions = save_table(positions, positions_path)
    bodies = parsed.select("key", "body", "quote_level").dropDuplicates(["key"])
    return bodies.join(positions, "key").select("key.conv_id", *_THREAD_COLUMNS)


def _message_key() -> Column:
    """Build the key that identifies a message and orders it within its conversation. The key is a
    struct, so it matches in joins even when a field is null."""
    is_turn_null = col("turn").isNull()
    text_hash = xxhash64("text")
    return struct(
        "conv_id",
        is_turn_null.alias("unnumbered"),
        "turn",
        "role",
        text_hash.alias("text_hash"),
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Extract each message's body and the distinct passages of its unquoted text and shallowest
    quote. Each passage has a quote level, a hash and a length in alphanumeric characters.
    """

    def parse_line(line: Column) -> Column:
        prefix = regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0)
        level = F.length(translate(prefix, " \t", ""))
        return struct(
            level.alias("level"), substr(line, F.length(prefix) + 1).alias("content")
        )

    def extract_level_passages(level: Column) -> Column:
        def to_passage(segment: Column, length: Column) -> Column:
            fields = (
                level.alias("level"),
                xxhash64(segment).alias("hash"),
                length.alias("length"),
            )
            return when(segment != "", struct(*fields))

        def extract_passages(text: Column) -> Column:
            text_passages = transform(
                _extract_normalized_passages(text), lambda x: to_passage(x, F.length(x))
            )
            symbol_passages = transform(
                _extract_symbol_lines(text), lambda x: to_passage(x, lit(0))
            )
            return F.filter(
                concat(text_passages, symbol_passages), lambda x: x.isNotNull()
            )

        # A line at a different quote level ends a paragraph, just like a blank line.
        lines = transform(
            "lines",
            lambda line: when(line["level"] == level, line["content"]).otherwise(""),
        )
        return bind_once(array_join(lines, "\n"), extract_passages)

    text = regexp_replace(
        regexp_replace("text", r"\r\n?", "\n"), _ATTRIBUTION_PATTERN, ""
    )
    quoted_lines = F.filter(
        "lines", lambda line: (line["level"] > 0) & line["content"].rlike(r"(?U)\S")
    )
    levels = F.filter(
        array(lit(0), array_min(quoted_lines["level"])), lambda n: n.isNotNull()
    )
    unquoted_lines = F.filter("lines", lambda line: line["level"] == 0)["content"]
    body = btrim(
        regexp_replace(array_join(unquoted_lines, "\n"), r"\n{3,}", "\n\n"),
        lit(" \t\n"),
    )
    return with_columns_evaluated_once(
        messages, {"lines": transform(split(text, "\n"), parse_line)}
    ).select(
        "key",
        body.alias("body"),
        array_max("lines.level").alias("quote_level"),
        flatten(transform(levels, extract_level_passages)).alias("passages"),
    )


def _extract_normalized_passages(text: Column) -> Column:
    """Return the distinct lines and sentences of a text, normalized to lowercase alphanumerics.

    The text must not contain carriage returns. They are used as sentence delimiters, so that lines
    and sentences can be normalized in a single pass.
    """

    def split_on(normalized: Column, delimiter: str, ignored_delimiter: str) -> Column:
        return split(replace(normalized, lit(ignored_delimiter)), delimiter)

    def split_passages(normalized: Column) -> Column:
        return array_union(
            split_on(normalized, "\n", "\r"), split_on(normalized, "\r", "\n")
        )

    delimited = lower(regexp_replace(text, _SENTENCE_END_PATTERN, "$0\r"))
    # Most of the characters to remove are spaces, which can be stripped without a regex.
    return bind_once(
        regexp_replace(replace(delimited, lit(" ")), _IGNORED_CHARS_PATTERN, ""),
        split_passages,
    )


def _extract_symbol_lines(text: Column) -> Column:
    """Return the distinct lines with no alphanumerics (e.g. a lone emoji), with whitespace removed."""
    lines = regexp_extract_all(text, lit(_SYMBOL_LINE_PATTERN), 0)
    return array_distinct(
        transform(lines, lambda line: regexp_replace(line, r"(?U)\s", ""))
    )


def _find_parent_candidates(parsed: DataFrame, min_passage_chars: int) -> DataFrame:
    """Return a candidate parent (``choice``) for each earlier message that a ``key`` quotes.

    A short passage becomes ambiguous after its second occurrence (``rival``), i.e. the second
    message to contain it. Each passage has one first occurrence and at most one second occurrence,
    so the joins do not fan out however often it repeats.
    """
    join_keys = ["hash", "conversation"]
    passages = parsed.select("conversation", "key", inline("passages"))
    unquoted = passages.filter("level = 0")
    first_occurrences = unquoted.groupBy(join_keys).agg(F.min("key").alias("parent"))
    short_passages = unquoted.filter(col("length") < min_passage_chars)
    occurrences = short_passages.select(
        *join_keys, col("key").alias("rival")
    ).distinct()
    rank = row_number().over(Window.partitionBy(join_keys).orderBy("rival"))
    second_occurrences = (
        occurrences.withColumn("rank", rank).filter("rank = 2").drop("rank")
    )
    links = (
        passages.filter("level > 0")
        .join(first_occurrences, join_keys)
        .join(second_occurrences, join_keys, "left")
    )
    links = links.filter("parent < key AND (rival IS NULL OR key <= rival)")
    grouped_links = links.groupBy("key", "parent")
    candidate = struct("n_chars", "parent").alias("choice")
    return grouped_links.agg(F.sum("length").alias("n_chars")).select("key", candidate)


def _best_parent() -> Column:
    return F.max("choice")["parent"].alias("parent")


def _compute_reading_order(replies: DataFrame, materialize: Materializer) -> DataFrame:
    """Compute ``position`` and ``reply_depth`` for each ``id``. Siblings must have consecutive ids.

    An Euler tour of a conversation enters each message (step ``2 * id``), visits its replies and
    exits it (step ``2 * id + 1``). Each step points to its predecessor, and the prefix sums of
    entries and exits up to a message give its position and depth.
    """
    siblings = replies.groupBy("key.conv_id", "parent")
    sibling_ranges = siblings.agg(
        F.min("id").alias("eldest"), F.max("id").alias("youngest")
    )
    parent_ids = replies.selectExpr("key AS parent", "id AS head")
    sibling_ranges = materialize(
        sibling_ranges.join(parent_ids, "parent")
        .unionByName(sibling_ranges.filter("parent IS NULL"), allowMissingColumns=True)
        .select("eldest", "youngest", "head")
    )
    nodes = (
        replies.select("id")
        .join(
            sibling_ranges.selectExpr("eldest AS id", "eldest", "head AS parent"),
            "id",
            "left",
        )
        .join(sibling_ranges.selectExpr("head AS id", "youngest"), "id", "left")
        .withColumn("elder", when(col("eldest").isNull(), col("id") - 1))
    )
    steps = materialize(nodes.selectExpr("""stack(2,
                2 * id, coalesce(2 * elder + 1, 2 * parent), 1L, 0L,
                2 * id + 1, coalesce(2 * youngest + 1, 2 * id), 0L, 1L
            ) AS (step, before, entries, exits)"""))
    entry_steps = _compute_prefix_sums(steps, materialize).filter("step % 2 = 0")
    return entry_steps.selectExpr(
        "step DIV 2 AS id",
        "entries - 1 AS position",
        "entries - exits - 1 AS reply_depth",
    )


def _compute_prefix_sums(steps: DataFrame, materialize: Materializer) -> DataFrame:
    """Compute the prefix sums of ``entries`` and ``exits`` along each Euler tour.

    Uses pointer doubling on ``before``. A finished step is carried into the next iteration only
    while another step points to it, so a long tour causes no extra passes over the short ones.
    """
    finished = steps.filter("before IS NULL")
    while not (unfinished := steps.filter("before IS NOT NULL")).isEmpty():
        predecessors = steps.toDF("before", "further", "more_entries", "more_exits")
        stacked = unfinished.join(predecessors, "before").selectExpr("""stack(2,
                step, further, entries + more_entries, exits + more_exits, false,
                before, further, more_entries, more_exits, true
            ) AS (step, before, entries, exits, carried)""")
        next_steps = materialize(stacked.filter("NOT carried OR before IS NULL"))
        finished = finished.union(
            next_steps.filter("before IS NULL AND NOT carried").drop("carried")
        )
        steps = next_steps.drop("carried")
    return finished
