"""Format chat logs as training text, dropping snapshots that are prefixes of longer conversations.

A service that logs the full history on every request stores a conversation of n exchanges n times.
Each turn gets a rolling hash of all turns up to it. A conversation whose final hash matches that of
a proper prefix of another is such a snapshot, and an anti-join removes it before rendering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    length,
    lit,
    md5,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shoptrail.operators.lookups import Lookup
from shoptrail.operators.ordering import order_within_keys, sum_of
from shoptrail.sources.scratch import materialize

UNKNOWN_ROLE = "unknown"

_TURN_ORDER_COLUMNS = ("turn", "role", "digest")

# A prefix is identified by two independent sums of its turns' hashes.
_PREFIX_SUM_COLUMNS = ("first_sum", "second_sum")


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters placed around each turn's role and text, and the role to train on."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


CHATML = ChatTemplate()


def count_duplicates(turns_df: DataFrame) -> DataFrame:
    """Return ``n_copies`` per ``conv_id``: its number of exact copies, or 0 if it is redundant.

    ``turns_df`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Conversations are compared by their ordered roles and texts. A prefix of a longer conversation
    gets 0. Among exact duplicates, the smallest ``conv_id`` gets the group size and the rest get 0.

    Null roles become ``unknown`` and null texts become empty. Duplicate rows count once. Ties on
    turn number are broken by role and text MD5, and null turn numbers sort first. Rows with a null
    ``conv_id`` form one conversation, which ranks last. Empty input yields an empty result.
    """
    return _count_duplicates_by_hash(_with_prefix_hashes(_normalize_turns(turns_df)))


def format_chats(
    turns_df: DataFrame, template: ChatTemplate = CHATML, turns_per_part: int = 512
) -> DataFrame:
    """Render the conversations that ``count_duplicates`` retains, with the same edge-case handling.

    Returns ``conv_id``, ``part``, ``n_copies``, ``n_turns``, ``text`` and ``trained_spans``. Each
    span holds the zero-based ``start`` and ``stop`` code point offsets of a message from the
    trained role, including its closing delimiter. Conversations longer than ``turns_per_part``
    turns are split into rows numbered from 0, whose texts concatenate to the full conversation.
    Texts may have any length and are not escaped.
    """
    normalized_df = _normalize_turns(turns_df)
    hashed_df = _with_prefix_hashes(normalized_df)
    # Only hashes have been shuffled so far. Join only non-default counts and parts onto the texts.
    chat_key = struct("conv_id").alias("chat")
    turn_key = struct("conv_id", *_TURN_ORDER_COLUMNS).alias("place")
    copies_lookup = Lookup(
        _count_duplicates_by_hash(hashed_df)
        .filter("n_copies != 1")
        .select(chat_key, "n_copies"),
        "copies",
    )
    part = floor(col("position") / turns_per_part).alias("part")
    parts_lookup = Lookup(
        hashed_df.select(turn_key, part).filter("part > 0"), "later-parts"
    )
    counted_df = copies_lookup.onto(
        normalized_df.select("*", chat_key, turn_key), "chat", "left"
    ).fillna({"n_copies": 1})
    deduped_df = parts_lookup.onto(
        counted_df.filter("n_copies > 0"), "place", "left"
    ).fillna({"part": 0})

    header = concat(lit(template.before_role), "role", lit(template.before_text))
    rendered_turn = struct(
        *_TURN_ORDER_COLUMNS,
        concat(header, "text", lit(template.after_text)).alias("text"),
        when(col("role") == template.trained_role, length(header)).alias(
            "trained_from"
        ),
    )
    grouped_by_part = deduped_df.groupBy("conv_id", "part", "n_copies")
    return grouped_by_part.agg(
        sort_array(collect_set(rendered_turn)).alias("turns")
    ).select(
        "conv_id",
        "part",
        "n_copies",
        size("turns").alias("n_turns"),
        array_join("turns.text", "").alias("text"),
        _build_training_spans(col("turns")).alias("trained_spans"),
    )


def _normalize_turns(turns_df: DataFrame) -> DataFrame:
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = coalesce("text", lit(""))
    return turns_df.select("conv_id", "turn", role, md5(text), text).toDF(
        "conv_id", *_TURN_ORDER_COLUMNS, "text"
    )


def _with_prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Add each turn's ``position``, its hashes, and the running sums of all preceding hashes.

    A turn's hash includes its position, so the sums are order-sensitive. Sums can also be computed
    in chunks when a conversation is too long for a single task.
    """
    turn_hashes = {
        f"own_{name}": xxhash64(lit(name), "position", "role", "digest").cast(
            "decimal(28)"
        )
        for name in _PREFIX_SUM_COLUMNS
    }
    hashed_turns = (
        order_within_keys(
            materialize(turns_df.drop("text").distinct(), "turns"),
            ["conv_id"],
            _TURN_ORDER_COLUMNS,
        )
        .look_back(position=sum_of(lit(1)))
        .apply(lambda df: df.withColumns(turn_hashes))
        .look_back(**{name: sum_of(f"own_{name}") for name in _PREFIX_SUM_COLUMNS})
    )
    return materialize(hashed_turns.rows(), "hashed-turns")


def _count_duplicates_by_hash(hashed_df: DataFrame) -> DataFrame:
    chat_key = struct("conv_id").alias("chat")
    chat_hashes_df = hashed_df.groupBy("conv_id").agg(
        *(F.sum(f"own_{name}").alias(name) for name in _PREFIX_SUM_COLUMNS)
    )
    # Deduplicate identical conversations and shared prefixes to one row each before the join.
    distinct_df = chat_hashes_df.groupBy(*_PREFIX_SUM_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    prefixes_df = (
        hashed_df.filter(col("position") > 0).select(*_PREFIX_SUM_COLUMNS).distinct()
    )
    maximal_df = distinct_df.join(
        prefixes_df, list(_PREFIX_SUM_COLUMNS), "anti"
    ).select(chat_key, "n_copies")
    counts_df = chat_hashes_df.select(chat_key).join(maximal_df, "chat", "left")
    return counts_df.select("chat.conv_id", zeroifnull("n_copies").alias("n_copies"))


def _build_training_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + turn["trained_from"]
        stop = acc["at"] + length(turn["text"])
        appended = array_append(
            acc["spans"], struct(start.alias("start"), stop.alias("stop"))
        )
        spans = when(start.isNull(), acc["spans"]).otherwise(appended)
        return struct(stop.alias("at"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, stop: int>>")
    return aggregate(
        turns, struct(lit(0).alias("at"), empty_spans.alias("spans")), accumulate_spans
    )["spans"]
