"""Turns conversations of typed content parts into training text with a loss mask.

Control strings all begin with ``<|``.  Every ``<`` of a text is written as ``<;``,
so no text, nor any two texts side by side, can form a control string, and reading
back is one replacement.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>\n"

_ATTACHMENT = re.compile(r"<\|(?:image|audio|document|file):\d+\|>")

#: Type of the `content` column: text parts carry text; the others carry ref and size.
CONTENT = "array<struct<type:string,text:string,ref:string,size:array<double>>>"


def escape(text: str | None) -> str:
    return (text or "").replace("<", "<;")


def unescape(text: str) -> str:
    return text.replace("<;", "<")


def _sizes(part: dict) -> list[float]:
    return [1 if s is None else s for s in part["size"] or []]


@dataclass
class PartVisitor:
    """Flattens parts in order; keeps text spans, attachment references and token counts.

    An image of `size` [width, height] takes a token per patch, audio of [seconds]
    and a document of [pages] a fixed number per unit.  A missing size counts as one
    patch, second or page.  A part of any other type is a file of one token; a NULL part
    is nothing.
    """

    patch: int = 28
    per_second: int = 25
    per_page: int = 512
    out: list[str] = field(default_factory=list)
    length: int = 0
    loss: list[tuple[int, int]] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.out.append(text)
        self.length += len(text)

    def visit(self, part: dict | None, learned: bool) -> None:
        if part is not None:
            getattr(self, f"visit_{part['type'] or 'text'}", self.visit_file)(part, learned)

    def visit_file(self, part: dict, learned: bool) -> None:
        self._attach("file", part, 1)

    def visit_text(self, part: dict, learned: bool) -> None:
        start = self.length
        self.write(escape(part["text"]))
        if learned and self.length > start:
            self.loss.append((start, self.length))

    def visit_image(self, part: dict, learned: bool) -> None:
        width, height = [*_sizes(part), 1, 1][:2]
        self._attach("image", part, ceil(width / self.patch) * ceil(height / self.patch))

    def visit_audio(self, part: dict, learned: bool) -> None:
        self._attach("audio", part, ceil([*_sizes(part), 1][0] * self.per_second))

    def visit_document(self, part: dict, learned: bool) -> None:
        self._attach("document", part, ceil([*_sizes(part), 1][0] * self.per_page))

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        self.write(f"<|{kind}:{len(self.attachments)}|>")
        self.attachments.append({"type": kind, "ref": part["ref"], "tokens": max(1, tokens)})


def format_turns(turns: list[dict], learned_role: str = "assistant") -> PartVisitor:
    """Visit all parts of all turns; only texts of `learned_role` are under the loss mask."""
    visitor = PartVisitor()
    for turn in turns:
        visitor.write(f"{TURN}{escape(turn['role'])}{BODY}")
        for part in turn["content"] or []:
            visitor.visit(part, turn["role"] == learned_role)
        visitor.write(END)
    return visitor


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn; attachments leave no text."""
    turns = []
    for turn in formatted.split(TURN)[1:]:
        role, body = turn.removesuffix(END).split(BODY)
        turns.append((unescape(role), unescape(_ATTACHMENT.sub("", body))))
    return turns


_FORMATTED = """conv_id long, formatted string, loss array<array<long>>,
    attachments array<struct<type:string,ref:string,tokens:long>>, expanded_tokens long"""


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = [format_turns(turns.as_py()) for turns in batch["turns"]]
        attachment = pa.struct([("type", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())])
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], pa.array(["".join(v.out) for v in done], pa.string()),
             pa.array([v.loss for v in done], pa.list_(pa.list_(pa.int64()))),
             pa.array([v.attachments for v in done], pa.list_(attachment)),
             pa.array([sum(a["tokens"] for a in v.attachments) for v in done], pa.int64())],
            ["conv_id", "formatted", "loss", "attachments", "expanded_tokens"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of conv_id, turn, role and text or content.

    `content` (see CONTENT) holds typed parts; without that column, `text` is the
    only part.  Turns are in order of `turn`, NULL first; ties, also repeated rows,
    are all kept, ordered by role and content.  NULL roles and texts are empty.
    `loss` lists the [start, end) characters of `formatted` to learn from;
    `expanded_tokens` is what the attachments' placeholders stand for.
    """
    if "content" not in turns.columns:
        null = F.lit(None)
        part = F.struct(F.lit("text").alias("type"), F.col("text"), null.cast("string").alias("ref"),
                        null.cast("array<double>").alias("size"))
        turns = turns.withColumn("content", F.array(part))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"),
                        F.struct("turn", "role", F.col("content").cast(CONTENT).alias("content")).alias("t"))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
            .mapInArrow(_format, _FORMATTED))
