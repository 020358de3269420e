"""Conversations as training text, with the spans that a model should learn to write.

A template marks turns with control strings. Where a turn's own text holds a
control string, a backslash is put behind its first character (and one more
where there are some already), so that no turn can close itself or open another,
and reading the text back gives every turn as it was.

Cases: a null role or text counts as empty; turns that share a number are
ordered by role and text; repeated rows are turns of their own; rows without a
conversation id form one conversation; roles and texts may hold anything of any
length, control strings and line ends included; other columns do not matter; an empty table gives an empty table. A
conversation is one row of output, so its turns meet in one task.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revwatch.llm.template import compile_template

#: Strings that chat models read as marks, not as text.
CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = (
    "{% for m in messages %}<|im_start|>{{ m.role | escape }}<|im_sep|>"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", re.S)


def escaper(controls: tuple[str, ...] = CONTROLS) -> tuple[Callable[[str | None], str], Callable[[str], str]]:
    """Functions that escape control strings in a text, and undo it.

    No control string may begin with the end of another: two that overlap in a
    text could not both be escaped.
    """
    for a in controls:
        if any(a[k:] and b.startswith(a[k:]) for b in controls for k in range(1, len(a))):
            raise ValueError(f"{a!r} overlaps another control string")
    plain = re.compile("|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in controls))
    marked = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in controls))
    return (lambda text: plain.sub(r"\\", text or "")), (lambda text: marked.sub("", text))


def format_conversations(rows: DataFrame, template: str = TEMPLATE, controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """``conv_id``, the formatted ``text``, and ``learn``, its spans of characters to learn from."""
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("messages"))
    compile_template(template, {"escape": escaper(controls)[0], "trim": str.strip})  # a faulty template fails here

    def render_all(conversations: pa.Array) -> pa.Array:
        render = compile_template(template, {"escape": escaper(controls)[0], "trim": str.strip})
        out = [render({"messages": messages.as_py()}) for messages in conversations]
        return pa.array([{"text": "".join(x.parts), "learn": [{"start": a, "end": b} for a, b in x.spans]} for x in out],
                        pa.struct([("text", pa.string()), ("learn", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    rendered = F.arrow_udf(render_all, "text string, learn array<struct<start int, end int>>").asNondeterministic()
    return turns.select("conv_id", rendered("messages").alias("out")).select("conv_id", "out.*")


def read_back(text: str | Column, learn: str | Column, controls: tuple[str, ...] = CONTROLS) -> Column:
    """The ``turns`` (role and text) of a text formatted by ``TEMPLATE``, and ``learned``, all text to learn from."""
    def read_all(texts: pa.Array, spans: pa.Array) -> pa.Array:
        restore = escaper(controls)[1]
        rows = []
        for text, learn in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            rows.append({"turns": [{"role": restore(a), "text": restore(b)} for a, b in _TURN.findall(text)],
                         "learned": "".join(restore(text[s["start"]:s["end"]]) for s in learn)})
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        return pa.array(rows, pa.struct([("turns", pa.list_(turn)), ("learned", pa.string())]))

    return F.arrow_udf(read_all, "turns array<struct<role string, text string>>, learned string").asNondeterministic()(text, learn)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and sum up what can be read back from each."""
    back = format_conversations(rows).withColumn("back", read_back("text", "learn"))
    told = F.transform("back.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id", F.size("back.turns").cast("long").alias("n_turns"), F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length("back.learned").cast("long").alias("loss_chars"), F.sha2("back.learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
