"""Format conversations and compute their loss masks, treating the chat template as a black box.

Each conversation prefix is rendered and diffed against the previous one, and new output is attributed to the last turn.
Rendering that turn with two placeholder texts then gives the span of its own text. If an earlier turn's text changes,
the template rewrites history, for example by dropping old reasoning or moving the system prompt.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firstbill.llm.chat_templates import (
    APPEND_ONLY_TEMPLATES,
    Template,
    Turn,
    instruction_template,
)
from firstbill.llm.tables import broadcast_if_small, with_running_sums
from firstbill.llm.texts import iter_rows
from firstbill.sources.workspace import ship_package, store

# Context turns before each part of a long conversation, for append-only templates. Others get the full history.
CONTEXT_TURNS = 2

_PLACEHOLDER_TEXTS = ("A", "B")
_EXAMPLES_SCHEMA = (
    "part long, parts long, revision int, text string, "
    "turns array<struct<role:string,start:int,end:int,text_start:int,text_end:int,loss:boolean>>"
)


@dataclass
class Example:
    """A training example: the rendered text and the spans of its turns."""

    text: str = ""
    turns: list[dict] = field(default_factory=list)


def _common_affix_length(first: str, second: str, at_end: bool = False) -> int:
    """Return the length of the longest common prefix, or of the longest common suffix if ``at_end`` is set."""

    def affix_matches(length: int) -> bool:
        return (
            second.endswith(first[len(first) - length :])
            if at_end
            else second.startswith(first[:length])
        )

    low, high = 0, min(len(first), len(second))
    # Rendered outputs usually diverge near the end, so check there before the binary search.
    for guess in (64, 1) if at_end else (high - 64, high):
        if low < guess <= high:
            low, high = (guess, high) if affix_matches(guess) else (low, guess - 1)
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if affix_matches(mid) else (low, mid - 1)
    return low


def _find_text_span(
    template: Template, history: Sequence[Turn], role: str, rendered: str
) -> tuple[int, int]:
    """Return the span of the last turn's text, bounded by the prefix and suffix that do not depend on that text."""
    probe_a, probe_b = (
        template([*history, Turn(role, placeholder)])
        for placeholder in _PLACEHOLDER_TEXTS
    )
    start = min(
        _common_affix_length(probe_a, probe_b), _common_affix_length(probe_a, rendered)
    )
    suffix_len = min(
        _common_affix_length(probe_a, probe_b, at_end=True),
        _common_affix_length(probe_a, rendered, at_end=True),
    )
    return start, max(start, len(rendered) - suffix_len)


def locate_turns(
    template: Template,
    turns: Sequence[Turn],
    loss_roles: Collection[str] = ("assistant",),
    context: int = 0,
    continued: bool = False,
) -> list[Example]:
    """Render turns and find their spans, starting a new example whenever the template rewrites history.

    Each example is the last rendering in which its turns are still unmodified, so every turn gets exactly one span.
    The first ``context`` turns get no span, and their output is omitted unless the template rewrites it.
    If the conversation is ``continued`` elsewhere, the last turn is only a lookahead to find the previous turn's end.
    """
    previous = template(turns[:context]) if context else ""
    prev_end = (
        _find_text_span(
            template, turns[: context - 1], turns[context - 1].role, previous
        )[1]
        if context
        else 0
    )
    examples, offset = [Example()], 0
    for index in range(context, len(turns)):
        role = turns[index].role
        rendered = template(turns[: index + 1])
        text_start, text_end = _find_text_span(template, turns[:index], role, rendered)
        start = min(_common_affix_length(previous, rendered), text_start)
        if continued and index == len(turns) - 1:
            if start >= prev_end:
                examples[-1].text, examples[-1].turns[-1]["end"] = (
                    previous[offset:start],
                    start - offset,
                )
            break
        if start < prev_end:
            examples.append(Example())
            start, offset = text_start, 0
        elif examples[-1].turns:
            # Update the previous turn's end, since a footer emitted only after the last turn now follows this one.
            examples[-1].turns[-1]["end"] = start - offset
        else:
            offset = start
        span = {
            "start": start,
            "end": len(rendered),
            "text_start": text_start,
            "text_end": text_end,
        }
        examples[-1].turns.append(
            {"role": role, "loss": role in loss_roles}
            | {k: v - offset for k, v in span.items()}
        )
        examples[-1].text = rendered[offset:]
        previous, prev_end = rendered, text_end
    return examples


def _split_into_parts(df: DataFrame, part_turns: int, append_only: bool) -> DataFrame:
    """Assign each turn to a ``part``. Each part also gets one lookahead turn, and earlier turns as ``context``."""
    unsplit_cols = {
        "part": lit(0).cast("long"),
        "parts": lit(1).cast("long"),
        "context": lit(False),
    }
    long_df = broadcast_if_small(
        store(df.groupBy("conversation").count().where(col("count") > part_turns))
    )
    if long_df.isEmpty():
        return df.withColumns(unsplit_cols)
    order = [asc_nulls_last("turn"), "role", "text"]
    row_number = col("number")
    numbered_df = with_running_sums(
        df.join(long_df, "conversation"), order, {"number": lit(1)}, by=["conversation"]
    )
    min_part, own_part, max_part = (
        floor((row_number + shift - 1) / part_turns) for shift in (-1, 0, CONTEXT_TURNS)
    )
    last_part = floor((col("count") - 1) / part_turns)
    part_ids = sequence(
        greatest(min_part, lit(0)),
        least(max_part, last_part) if append_only else last_part,
    )
    exploded_df = numbered_df.withColumn("part", explode(part_ids))
    parts_df = exploded_df.withColumns(
        {"parts": last_part + 1, "context": col("part") > own_part}
    ).drop("number", "count")
    return (
        df.join(long_df, "conversation", "anti")
        .withColumns(unsplit_cols)
        .unionByName(parts_df)
    )


def format_conversations(
    conversations: DataFrame,
    template: Template = instruction_template,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = 512,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    The output columns are ``conv_id``, ``part``, ``parts`` (the part count), ``revision``, ``text`` and ``turns``. Each
    turn has a ``role``, its full span and text span in code points, and a ``loss`` flag for whether its text counts
    toward the loss. A ``revision`` above 0 means that the template rewrote history; see ``locate_turns``.

    Conversations longer than ``part_turns`` turns are split into parts. Revision 0 of a part continues the last example
    of the previous part, so concatenating them reproduces the unsplit examples. To ensure this, each part is rendered
    with all earlier turns as context. Templates in ``APPEND_ONLY_TEMPLATES`` need only ``CONTEXT_TURNS`` of them.

    Turns are sorted by turn number (nulls last), role and text, and duplicates are kept. A null role or text becomes an
    empty string, and text is never truncated. Rows with a null id form one conversation. Other columns are ignored,
    and empty input produces empty output.
    """
    ship_package(conversations.sparkSession)
    schema = StructType(
        [conversations.schema["conv_id"], *StructType.fromDDL(_EXAMPLES_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = (
            {
                "conv_id": conv_id,
                "part": part,
                "parts": num_parts,
                "revision": revision,
                **vars(example),
            }
            for conv_id, part, num_parts, context, roles, texts in iter_rows(batches)
            for revision, example in enumerate(
                locate_turns(
                    template,
                    [*map(Turn, roles, texts)],
                    loss_roles,
                    context,
                    continued=part + 1 < num_parts,
                )
            )
            if example.turns
        )
        while rows := list(islice(examples, 256)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    filled_cols = [
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    ]
    turns_df = conversations.select(
        struct("conv_id").alias("conversation"), "turn", *filled_cols
    )
    sorted_turns = sort_array(
        collect_list(struct(isnull("turn"), "turn", "role", "text"))
    ).alias("turns")
    by_part = _split_into_parts(
        turns_df, part_turns, template in APPEND_ONLY_TEMPLATES
    ).groupBy("conversation", "part", "parts")
    parts_df = by_part.agg(count_if("context").alias("context"), sorted_turns)
    columns = [
        "conversation.conv_id",
        "part",
        "parts",
        "context",
        "turns.role",
        "turns.text",
    ]
    return parts_df.select(*columns).mapInArrow(render_batches, schema)
