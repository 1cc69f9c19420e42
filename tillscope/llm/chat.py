"""Chat formatting with any template: the template is a black box that turns messages into one text.

Where each turn lies in the output is found by rendering one more turn at a time and comparing with the
output before.  No template has to report positions.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Messages are (role, text) pairs.
Template = Callable[[Sequence[tuple[str, str]]], str]

SPAN = "struct<role: string, first: long, last: long, text_first: long, text_last: long>"


def escape(text: str) -> str:
    """Put a backslash before every character that control strings are made of."""
    return text.replace("\\", "\\\\").replace("<", "\\<").replace(">", "\\>")


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


def marked_turns(messages: Sequence[tuple[str, str]]) -> str:
    """The default template: each turn between ``<turn role>`` and ``</turn>`` lines, escaped inside."""
    return "".join(f"<turn {escape(role)}>\n{escape(text)}\n</turn>\n" for role, text in messages)


def parse_marked_turns(formatted: str) -> list[tuple[str, str]]:
    """Read the messages back from :func:`marked_turns`."""
    inside = r"((?:[^\\<>]++|\\.)*+)"
    return [(unescape(role), unescape(text[:-1])) for role, text in re.findall(f"(?s)<turn {inside}>\n{inside}</turn>\n", formatted)]


def locate_turns(template: Template, messages: Sequence[tuple[str, str]]) -> tuple[str, list[tuple], int | None]:
    """Render all messages; return the output, each turn's span and the first turn that rewrote history.

    A span is (role, first, last, text_first, text_last), ends exclusive: the whole turn, and its text
    inside.  The text's place shows where two renderings part that differ in that text only.  If a turn
    changes what was rendered before it, no earlier position can be trusted: there are no spans then, and
    the turn's number is returned.
    """
    spans, before = [], template(messages[:0])
    for number, (role, text) in enumerate(messages):
        now = template(messages[: number + 1])
        if not now.startswith(before):
            return template(messages), [], number
        one, other = (template([*messages[:number], (role, probe)]) for probe in "xy")
        if len(one) != len(other) or not one.startswith(before):
            return template(messages), [], number
        head = len(os.path.commonprefix([one[len(before) :], other[len(before) :]])) + len(before)
        spans.append((role, len(before), len(now), head, len(now) - (len(one) - head - 1)))
        before = now
    return before, spans, None


def format_conversations(conversations: DataFrame, template: Template = marked_turns, train_on: str = "assistant") -> DataFrame:
    """Format every conversation; one row each, for NULL ids too.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Rows are ordered by turn, NULL
    first, then by role and text where turns repeat; NULL roles and texts count as empty.  Repeated rows
    are turns of their own.

    Returns ``conv_id``, ``formatted``, ``spans`` (see :func:`locate_turns`; positions count code
    points), ``loss`` (the text spans of ``train_on`` turns, which training should learn from) and
    ``rewritten_at``, the first turn that changed earlier output, or NULL.
    """

    @F.pandas_udf(f"formatted string, spans array<{SPAN}>, rewritten_at long")
    def render(turns: pd.Series) -> pd.DataFrame:
        rows = [locate_turns(template, [(t["role"], t["text"]) for t in messages]) for messages in turns]
        return pd.DataFrame({
            "formatted": [text for text, _, _ in rows],
            "spans": [[dict(zip(("role", "first", "last", "text_first", "text_last"), span)) for span in spans] for _, spans, _ in rows],
            "rewritten_at": pd.array([at for _, _, at in rows], "Int64"),
        })

    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rendered = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("turns"))
    return rendered.select("conv_id", render("turns").alias("_")).select(
        "conv_id", "_.formatted", "_.spans", F.filter("_.spans", lambda s: s["role"] == train_on).alias("loss"), "_.rewritten_at"
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """The turns and trained texts that the output of the default template holds.

    Adds ``turns`` (array of role and text) and ``trained``, all text under the loss spans, unescaped.
    """

    @F.pandas_udf("turns array<struct<role: string, text: string>>, trained string")
    def parse(texts: pd.Series, losses: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            "turns": [[{"role": r, "text": t} for r, t in parse_marked_turns(text)] for text in texts],
            "trained": [unescape("".join(text[s["text_first"] : s["text_last"]] for s in loss)) for text, loss in zip(texts, losses)],
        })

    return formatted.withColumn("_", parse("formatted", "loss")).withColumns({"turns": F.col("_.turns"), "trained": F.col("_.trained")}).drop("_")
