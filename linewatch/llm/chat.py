"""Conversations as training text with a mask of what the model is to learn.

A template (see ``templates``) sets control strings around the turns. Where a
turn's own text contains a control string, a backslash after its first
character takes its force; reading back removes it, so every text survives.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewatch.llm.templates import compile_template
from linewatch.session import ship_package

TURN, TEXT, END = "[INST]", "[/INST]", "</s>"
CONTROLS = (TURN, TEXT, END)
TEMPLATE = (
    "{% for m in messages %}" + TURN + "{{ m.role|escape }}" + TEXT
    + "{% if m.role == 'assistant' %}{% generation %}{{ m.text|escape }}{% endgeneration %}"
    "{% else %}{{ m.text|escape }}{% endif %}" + END + "{% endfor %}")


def escaper(controls: tuple[str, ...] = CONTROLS) -> Callable[[str], str]:
    """Adds a backslash after the first character of each control string, also
    where backslashes already stand there."""
    slashed = re.compile("|".join(f"{re.escape(c[0])}\\\\*{re.escape(c[1:])}" for c in controls))
    return lambda text: slashed.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescaper(controls: tuple[str, ...] = CONTROLS) -> Callable[[str], str]:
    """Undoes what ``escaper`` did."""
    slashed = re.compile("|".join(f"{re.escape(c[0])}\\\\+{re.escape(c[1:])}" for c in controls))
    return lambda text: slashed.sub(lambda m: m[0][0] + m[0][2:], text)


def format_conversations(turns: DataFrame, template: str = TEMPLATE,
                         controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and ``learned``, the character
    ranges that the template marks as generated.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``; others
    are ignored. Turns come in order, equal ones by role and text; repeated
    rows are turns of their own. Null roles and texts are empty. A
    conversation is one training text, so it is put together in one task.
    """
    ship_package(turns.sparkSession)
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))

    @F.arrow_udf("formatted string, learned array<struct<first:int,last:int>>")
    def render(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        form = compile_template(template, escaper(controls))
        for batch in batches:
            made = [form({"messages": messages}) for messages in batch.to_pylist()]
            yield pa.array([{"formatted": "".join(o.pieces),
                             "learned": [{"first": a, "last": b} for a, b in o.marks]} for o in made],
                           pa.struct([("formatted", pa.string()), ("learned", pa.list_(
                               pa.struct([("first", pa.int32()), ("last", pa.int32())])))]))

    return whole.select("conv_id", render("messages").alias("o")).select("conv_id", "o.*")


def read_back(formatted: DataFrame) -> DataFrame:
    """``formatted`` (of ``format_conversations`` with the standard template) with a
    struct ``read``: the ``turns`` as they were and the ``learned`` text."""

    @F.arrow_udf("turns array<struct<role:string,text:string>>, learned string")
    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        plain = unescaper()
        turn = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.S)
        for texts, marks in batches:
            yield pa.array([{"turns": [{"role": plain(a), "text": plain(b)} for a, b in turn.findall(text)],
                             "learned": "".join(plain(text[m["first"]:m["last"]]) for m in spans)}
                            for text, spans in zip(texts.to_pylist(), marks.to_pylist())],
                           pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()),
                                                                    ("text", pa.string())]))),
                                      ("learned", pa.string())]))

    return formatted.withColumn("read", read("formatted", "learned"))
