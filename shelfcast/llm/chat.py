"""Build training text from a chat service's event log.

The log has the columns ``conv_id, seq, turn, kind, role, text``. ``seq`` can be any sortable type
and orders events within a conversation. ``turn`` identifies the message an event applies to:

* ``message`` creates a message with a role and text;
* ``delta`` appends streamed text to the turn's latest message, and is ignored if there is none;
* ``edit`` replaces that message's text, and ``regenerate`` resets it for new deltas. Both create
  the message if it is missing, and discard later turns, which responded to the old text.

The log is partitioned by conversation, sorted by ``seq``, replayed into the final messages and then
rendered. To limit task memory, long conversations are split into *parts* of consecutive turns. The
only state a part needs from the others is the ``seq`` at which it was last invalidated.
"""

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm import chat_template
from shelfcast.llm.columns import text_or_empty
from shelfcast.llm.workers import map_partition

MESSAGE, EDIT, REGENERATE, DELTA = KINDS = ("message", "edit", "regenerate", "delta")
TURNS_PER_PART = 64

_MAX_TURN = 2**63 - 1
_PART_SCHEMA = (
    "conv_id long, part long, is_whole boolean, n_turns long, formatted string, "
    "loss_spans array<struct<start: long, end: long>>"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)


def format_conversations(
    events_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return ``n_turns``, ``formatted`` text and ``loss_spans`` per ``conv_id`` and ``part``.

    Concatenating the parts in order gives the full conversation. Most conversations have a single
    part, flagged ``is_whole``. Loss spans are the code point ranges of assistant content within
    the part's text, excluding delimiters.

    Redelivered events are deduplicated. Ties on ``seq`` are broken by turn, `KINDS` order, role and
    text. A null ``seq`` sorts first and a null ``turn`` last. A null role or text is treated as
    empty. Null ids are grouped into one conversation. Extra columns and events with a null or
    unknown kind are ignored. Conversations with no remaining messages produce no rows.
    """
    log_df = events_df.filter(F.col("kind").isin(*KINDS)).select(
        _part_key(turns_per_part).alias("key"),
        "seq",
        _turn_sort_key().alias("turn"),
        "kind",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    kind_order = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    sorted_df = (
        log_df.repartition("key")
        .join(_get_multipart_metadata(log_df), "key", "left")
        .filter("discarded_at IS NULL OR seq >= discarded_at")
        .distinct()
        .sortWithinPartitions("key", "seq", "turn", kind_order, "role", "text")
        .select(
            "key.*", F.isnull("parts").alias("is_whole"), "turn", "kind", "role", "text"
        )
    )
    return map_partition(sorted_df, _format_parts, _PART_SCHEMA)


def turns_to_events(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Convert each ``conv_id, turn, role, text`` row to a message event, preserving duplicates.

    Rows within a turn are ordered by role and text. Null turns sort last. The result is already
    partitioned as `format_conversations` requires.
    """
    partitioned_df = turns_df.repartition(_part_key(turns_per_part))
    turn_window = Window.partitionBy(_part_key(turns_per_part), "turn").orderBy(
        "role", "text"
    )
    seq = F.struct(
        _turn_sort_key().alias("turn"), F.row_number().over(turn_window).alias("place")
    )
    kind = F.lit(MESSAGE).alias("kind")
    return partitioned_df.select(
        "conv_id", seq.alias("seq"), "turn", kind, "role", "text"
    )


def compute_round_trip_digests(parts: DataFrame) -> DataFrame:
    """Parse the output of `format_conversations` and compute digests for each conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a line feed. ``loss_sha256``
    and ``loss_chars`` cover the unescaped text in the loss spans. Hashing is order-dependent, so a
    multipart conversation is streamed through a single task, one part at a time.
    """
    multipart_df = parts.filter(~F.col("is_whole")).repartition("conv_id")
    single_part_digests_df, multipart_digests_df = (
        map_partition(
            df.select("conv_id", "formatted", "loss_spans"),
            _compute_digests,
            _DIGEST_SCHEMA,
        )
        for df in (
            parts.filter("is_whole"),
            multipart_df.sortWithinPartitions("conv_id", "part"),
        )
    )
    return single_part_digests_df.unionByName(multipart_digests_df)


def replay_events(events: Iterable[tuple[int, str, str, str]]) -> list[tuple[str, str]]:
    """Replay ``(turn, kind, role, text)`` events and return the final ``(role, text)`` messages."""
    turns: dict[int, list[tuple[str, list[str]]]] = {}
    for turn, kind, role, text in events:
        if kind == MESSAGE:
            turns.setdefault(turn, []).append((role, [text]))
        elif kind in (EDIT, REGENERATE):
            turns = {
                index: turn_msgs for index, turn_msgs in turns.items() if index <= turn
            }
            messages = turns.setdefault(turn, [(role, [])])
            messages[-1] = (messages[-1][0], [text])
        elif turn in turns:
            turns[turn][-1][1].append(text)
    return [
        (role, "".join(chunks))
        for turn in sorted(turns)
        for role, chunks in turns[turn]
    ]


def _turn_sort_key() -> Column:
    return F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN))


def _part_key(turns_per_part: int) -> Column:
    """Build the ``(conv_id, part)`` join key as a struct, which makes the join null-safe."""
    if turns_per_part < 1:
        raise ValueError("a part needs at least one turn")
    part = F.call_function("div", _turn_sort_key(), F.lit(turns_per_part))
    return F.struct(F.col("conv_id").cast("long").alias("conv_id"), part.alias("part"))


def _get_multipart_metadata(log_df: DataFrame) -> DataFrame:
    """Return each part of a multipart conversation with the latest rewrite in any earlier part."""
    rewrite_seq = F.when(F.col("kind").isin(EDIT, REGENERATE), F.col("seq"))
    conv_window = Window.partitionBy("key.conv_id")
    preceding_window = conv_window.orderBy("key.part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    parts = log_df.groupBy("key").agg(F.max(rewrite_seq).alias("last_rewrite"))
    return parts.select(
        "key",
        F.max("last_rewrite").over(preceding_window).alias("discarded_at"),
        F.count("*").over(conv_window).alias("parts"),
    ).filter("parts > 1")


def _format_parts(events: Iterator[tuple]) -> Iterator[tuple]:
    for part_key, group in itertools.groupby(events, itemgetter(0, 1, 2)):
        if messages := replay_events(event[3:] for event in group):
            yield *part_key, len(messages), *chat_template.render(messages)


def _compute_digests(parts: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, group in itertools.groupby(parts, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, formatted, spans in group:
            formatted_chars += len(formatted)
            for role, text in chat_template.read(formatted):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in spans:
                text = chat_template.unescape(formatted[span["start"] : span["end"]])
                loss_hash.update(text.encode())
                loss_chars += len(text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
