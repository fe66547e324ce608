"""Convert a chat service's event log into training text with a loss mask, using only Spark SQL.

Each event belongs to the message keyed by (``conv_id``, ``turn``, ``message_id``) and has a ``seq``,
a ``kind``, a ``role`` and a ``text``. The event kinds are:

- ``message``, ``edit``, ``regenerate``: overwrite the message text
- ``delta``: append streamed text to the message
- ``delete``: remove the message until one of the first three kinds restores it

The log is shuffled once, by conversation and ``part``. A part is a range of ``turns_per_part`` turn numbers,
so a very long conversation is spread over many tasks and rows. Concatenate its parts in order to get the full text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame

from voltscout.functions.sql import literal, literals, named_columns

EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")
TURNS_PER_PART = 256
LOSS_ROLES = ("assistant",)


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiter tags. A turn is rendered as ``opening``, the role, ``body``, the text, ``closing`` and a newline.

    A tag inside a role or text is escaped by adding a backslash after its ``<``, even if it already has some.
    This prevents turn injection, is reversible, and leaves all other text unchanged.
    """

    opening: str = "<turn>"
    body: str = "<text>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        tags = set(astuple(self))
        if len(tags) < 3 or not all(re.fullmatch(r"<[^<>\\]+>", tag) for tag in tags):
            raise ValueError("A template needs three different tags of the form <name>")

    def escaped(self, text_expr: str) -> str:
        """Return a SQL expression that escapes every template tag in ``text_expr``."""
        return f"regexp_replace({text_expr}, {literal(f'<{self._rest_of_tag}')}, {literal(r'<\\')})"

    def unescaped(self, text_expr: str) -> str:
        """Return a SQL expression that reverses ``escaped``."""
        return (
            f"regexp_replace({text_expr}, {literal(rf'<\\{self._rest_of_tag}')}, '<')"
        )

    @property
    def _rest_of_tag(self) -> str:
        return (
            rf"(?=\\*+(?:{'|'.join(_quote_regex(tag[1:]) for tag in astuple(self))}))"
        )


DEFAULT_TEMPLATE = ChatTemplate()


def reconstruct_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the final ``conv_id``, ``turn``, ``message_id``, ``role`` and ``text`` of each non-deleted message.

    Events are applied in ``seq`` order, nulls first, with ties broken by ``EVENT_KINDS`` order and then by
    text. Duplicate events are applied once, and events with an unknown or null kind are ignored. The latest
    non-null role is used. A null text or role becomes an empty string, and null keys are grouped like any other.
    """
    return _apply_events(events, turns_per_part).drop("part")


def render_messages(
    messages: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_roles: Sequence[str] = LOSS_ROLES,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text. Other columns are dropped.

    Returns one row per ``conv_id`` and ``part``, with the ``formatted`` text and a ``loss_mask``: the zero-based
    ``start`` and ``length``, in code points, of each text from ``loss_roles``. Every input row becomes a turn,
    without deduplication or truncation. Turns are ordered by number, nulls last, then by role and text. A null
    role or text becomes an empty string, rows with a null ``conv_id`` form one conversation, and empty input
    produces empty output.
    """
    parts = _repartition_by_part(
        messages,
        turns_per_part,
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    return _render_parts(parts, template, loss_roles)


def format_event_log(
    events: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_roles: Sequence[str] = LOSS_ROLES,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply ``reconstruct_messages`` and then ``render_messages``, using a single shuffle."""
    return _render_parts(_apply_events(events, turns_per_part), template, loss_roles)


def parse_rendered(
    rendered: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Add the ``turns`` parsed from the formatted text and the ``loss_text`` selected by the mask, both unescaped."""
    split_expr = f"split(formatted, {literal(_quote_regex(template.closing) + r'\n')})"
    role_expr = f"substring(substring_index(piece, {literal(template.body)}, 1), {len(template.opening) + 1})"
    text_expr = f"substring_index(piece, {literal(template.body)}, -1)"
    turn_expr = f"named_struct('role', {template.unescaped(role_expr)}, 'text', {template.unescaped(text_expr)})"
    span_text_expr = template.unescaped(
        "substring(formatted, span.start + 1, span.length)"
    )
    return rendered.selectExpr(
        "*",
        f"transform(filter({split_expr}, piece -> piece <> ''), piece -> {turn_expr}) AS turns",
        f"array_join(transform(loss_mask, span -> {span_text_expr}), '') AS loss_text",
    )


def part_number_expr(turns_per_part: int = TURNS_PER_PART) -> str:
    """Return a SQL expression for the part number of a row's ``turn``. Null turns go in the last part."""
    return f"coalesce(bigint(turn), {2**63 - 1}) div {turns_per_part:d}"


def _quote_regex(tag: str) -> str:
    return rf"\Q{tag}\E"


def _repartition_by_part(
    df: DataFrame, turns_per_part: int, *columns: str
) -> DataFrame:
    with_part = df.selectExpr(
        "conv_id", f"{part_number_expr(turns_per_part)} AS part", "turn", *columns
    )
    return with_part.repartition("conv_id", "part")


def _apply_events(events: DataFrame, turns_per_part: int) -> DataFrame:
    """Replay each message's events. Only the last non-delta event and later deltas affect the text, so it is built once."""
    kind_rank = f"array_position(array({literals(EVENT_KINDS)}), kind)"
    event_expr = f"struct(seq, {kind_rank} AS step, coalesce(text, '') AS text, role, kind) AS event"
    parts = _repartition_by_part(
        events.filter(f"kind IN ({literals(EVENT_KINDS)})"),
        turns_per_part,
        "message_id",
        event_expr,
    )
    keys = ["conv_id", "part", "turn", "message_id"]
    logs = parts.groupBy(*keys).agg(
        *named_columns(log="sort_array(collect_set(event))")
    )
    last_non_delta_index = "array_max(transform(log, (event, place) -> IF(event.kind = 'delta', 0, place)))"
    return (
        logs.selectExpr(
            "*", f"slice(log, {last_non_delta_index} + 1, size(log)) AS live"
        )
        .filter("live[0].kind <> 'delete'")
        .selectExpr(
            *keys,
            "coalesce(try_element_at(array_compact(log.role), -1), '') AS role",
            "array_join(live.text, '') AS text",
        )
    )


def _render_parts(
    parts: DataFrame, template: ChatTemplate, loss_roles: Sequence[str]
) -> DataFrame:
    suffix = template.closing + "\n"
    header_expr = f"{literal(template.opening)} || {template.escaped('role')} || {literal(template.body)}"
    escaped = parts.selectExpr(
        "*", f"{header_expr} AS header", f"{template.escaped('text')} AS body"
    )
    window_spec = "PARTITION BY conv_id, part ORDER BY turn NULLS LAST, role, text ROWS UNBOUNDED PRECEDING"
    with_offsets = escaped.selectExpr(
        "*",
        f"sum(length(header) + length(body) + {len(suffix)}) OVER ({window_spec}) AS reached",
    )
    span_expr = f"named_struct('start', int(reached) - {len(suffix)} - length(body), 'length', length(body))"
    loss_span_expr = f"IF(role IN ({literals([*loss_roles, None])}), {span_expr}, NULL)"
    turn_expr = f"struct(reached, header || body || {literal(suffix)} AS piece, {loss_span_expr} AS span)"
    grouped = with_offsets.groupBy("conv_id", "part").agg(
        *named_columns(turns=f"sort_array(collect_list({turn_expr}))")
    )
    return grouped.selectExpr(
        "conv_id",
        "part",
        "array_join(turns.piece, '') AS formatted",
        "array_compact(turns.span) AS loss_mask",
    )
