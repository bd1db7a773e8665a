"""Formats conversations with a chat template and finds each turn in the output.

The template is a black box: a function from turns to text.  Rendering one turn
more each time and comparing the results shows where a turn's text lands,
whatever the template puts around it.  If a longer prefix changes what was
already there, the template rewrites history, and no span would be valid: such
conversations are marked and carry no spans.  Rendering a turn with two
different probe texts shows where its own content begins and ends, which gives
the loss mask of assistant turns.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.text import whole_text

Turn = tuple[str, str]
#: Turns up to which every prefix of a conversation is rendered whatever the template.
LONG_TURNS = 200
SPAN = "struct<start:int,end:int,text_start:int,text_end:int,loss:boolean>"
FORMATTED = f"conv_id long, formatted string, rewrites_history boolean, spans array<{SPAN}>"


def escape(text: str) -> str:
    """Puts a backslash into every ``<|``, so that no text can contain a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: Column) -> Column:
    """Takes back what ``escape`` did."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def marked_turns(turns: list[Turn]) -> str:
    """The standard template: ``<|im_start|>role``, the text on the next lines, ``<|im_end|>``."""
    return "".join(f"<|im_start|>{escape(role).replace(chr(10), ' ')}\n{escape(text)}<|im_end|>\n" for role, text in turns)


def _common(a: str, b: str) -> int:
    return len(os.path.commonprefix((a, b)))


def _frame(said: list[Turn], role: str, template: Callable[[list[Turn]], str]) -> tuple[str, str]:
    """What the template puts before and after the text of the next turn, from two probes."""
    before = len(template(said))
    one, two = (template([*said, (role, probe)]) for probe in ("a", "b"))
    head, tail = _common(one, two), _common(one[::-1], two[::-1])
    return one[before:head], one[len(one) - tail:]


def _span(at: int, added: str, frame: tuple[str, str], role: str) -> dict:
    return {"start": at, "end": at + len(added), "text_start": at + len(frame[0]), "text_end": at + len(added) - len(frame[1]),
            "loss": role == "assistant"}


def turn_spans(turns: list[Turn], template: Callable[[list[Turn]], str],
               independent: bool = False) -> tuple[str, list[dict] | None]:
    """The formatted conversation and the span of each turn, or None if the template rewrites history.

    Every prefix is rendered and compared with the one before, which takes time
    with the square of the number of turns.  A role's frame is probed where the
    role first speaks, and again at each turn that does not show it.  If a
    template is declared ``independent``, adding every turn as it renders it
    alone, conversations of more than ``LONG_TURNS`` turns are joined from single turns.
    """
    if independent and len(turns) > LONG_TURNS:
        return _joined(turns, template)
    before, spans, frames = template([]), [], {}
    for i, (role, _) in enumerate(turns):
        now = template(turns[:i + 1])
        if not now.startswith(before):
            return template(turns), None
        added = now[len(before):]
        head, tail = frames.get(role) or frames.setdefault(role, _frame(turns[:i], role, template))
        if not (added.startswith(head) and added.endswith(tail) and len(added) >= len(head) + len(tail)):
            head, tail = _frame(turns[:i], role, template)
        spans.append(_span(len(before), added, (head, tail), role))
        before = now
    return before, spans


def _joined(turns: list[Turn], template: Callable[[list[Turn]], str]) -> tuple[str, list[dict]]:
    """The same for a template that adds turns independently."""
    opening = template([])
    frames = {role: _frame([], role, template) for role, _ in turns}
    pieces, spans, at = [opening], [], len(opening)
    for turn in turns:
        pieces.append(template([turn])[len(opening):])
        spans.append(_span(at, pieces[-1], frames[turn[0]], turn[0]))
        at += len(pieces[-1])
    return "".join(pieces), spans


def format_conversations(turns: DataFrame, template: Callable[[list[Turn]], str] = marked_turns,
                         independent: bool | None = None) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, rewrites_history, spans``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Every row is a turn, repeated ones too.  Turns are ordered by number (null
    first); rows with the same number by role, then text.  Null roles and texts
    count as empty; rows without a conversation id form one conversation.
    Spans count code points of ``formatted``; ends are exclusive; ``loss``
    marks what a model should learn to write.  ``independent`` declares that
    the template adds turns independently, as the standard one does; see ``turn_spans``.
    """
    alone = template is marked_turns if independent is None else independent

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, said in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text, spans = turn_spans([(t["role"], t["text"]) for t in said], template, alone)
                rows.append((conv_id, text, spans is None, spans or []))
            span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("text_start", pa.int32()),
                              ("text_end", pa.int32()), ("loss", pa.bool_())])
            types = (pa.int64(), pa.string(), pa.bool_(), pa.list_(span))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                             ["conv_id", "formatted", "rewrites_history", "spans"])

    said = F.struct(F.col("turn").cast("long").alias("turn"), whole_text("role").alias("role"), whole_text("text").alias("text"))
    grouped = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("said"))
    return grouped.mapInArrow(render, FORMATTED)


def formatted_report(turns: DataFrame) -> DataFrame:
    """Reads every conversation back from its formatted text: turns, loss text and their digests."""
    def part(start: Column, end: Column) -> Column:
        return F.substring("formatted", start + 1, end - start)

    pieces = F.transform("spans", lambda s: F.struct(
        unescaped(F.regexp_extract(part(s["start"], s["text_start"]), r"^<\|im_start\|>(.*)\n$", 1)).alias("role"),
        unescaped(part(s["text_start"], s["text_end"])).alias("text"), s["loss"].alias("loss")))
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["text"]), "")
    return (format_conversations(turns).withColumn("turns", pieces).withColumn("loss", loss).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
        .alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "rewrites_history"))
