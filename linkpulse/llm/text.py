"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(col: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space, as long."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def text_groups(texts: Sequence[str | None], most: int = 1 << 18) -> Iterator[tuple[int, list[str]]]:
    """(number of the first, texts) for runs of texts that hold about ``most`` characters together."""
    group: list[str] = []
    size = 0
    for i, text in enumerate(texts):
        group.append(text or "")
        size += len(group[-1])
        if size >= most or i == len(texts) - 1:
            yield i + 1 - len(group), group
            group, size = [], 0
