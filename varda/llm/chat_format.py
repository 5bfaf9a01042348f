"""Formats chat turns with typed content parts into training text, and reads it back.

A visitor flattens each turn's text, image, audio and document parts in order. Attachments
become placeholders; their references and the number of tokens each will expand to are
recorded beside the text. Control strings inside texts are escaped, so a text can never end
its turn or start another, and reading back returns every text unchanged.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|says|>\n", "<|end|>\n"
PLACEHOLDER = re.compile(r"<\|(?:image|audio|document):\d+\|>")
#: Roles whose text a model learns to write.
LEARNED_ROLES = ("assistant",)

#: Tokens of an image for each square of so many pixels, of audio for each second, and of a
#: document for each page.
IMAGE_SQUARE, AUDIO_TOKENS, PAGE_TOKENS = 28, 25, 1024

#: The parts of a turn are an array of these; fields that a type does not use may be null.
PART = "struct<type:string,text:string,reference:string,width:int,height:int,seconds:double,pages:int>"
ATTACHMENTS = "array<struct<type:string,reference:string,tokens:bigint>>"


def escape(text: str) -> str:
    """Mark backslashes and bars.

    Every control string holds a bar after ``<``, so no text can form one, not even together
    with the text parts beside it.
    """
    return text.replace("\\", "\\\\").replace("|", "\\|")


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


@dataclass
class PartFlattener:
    """Visits the parts of one turn in order and gathers its content and attachments."""

    content: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        handler = getattr(self, f"visit_{part['type'] or 'text'}", None)
        if handler is None:
            raise ValueError(f"unknown content part type: {part['type']!r}")
        handler(part)

    def visit_text(self, part: dict) -> None:
        self.content.append(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        squares = math.ceil((part["width"] or 0) / IMAGE_SQUARE) * math.ceil((part["height"] or 0) / IMAGE_SQUARE)
        self._attach(part, squares)

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * AUDIO_TOKENS))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * PAGE_TOKENS)

    def _attach(self, part: dict, tokens: int) -> None:
        self.content.append(f"<|{part['type']}:{len(self.attachments)}|>")
        self.attachments.append({"type": part["type"], "reference": part["reference"], "tokens": max(tokens, 1)})


def format_turn(role: str | None, parts: list[dict]) -> tuple[str, int, int, list[dict]]:
    """The turn's text, the start and end of its learned part in it, and its attachments."""
    flattener = PartFlattener()
    for part in parts:
        flattener.visit(part)
    head, content = TURN + escape(role or "") + BODY, "".join(flattener.content)
    start = len(head)
    end = start + len(content) if role in LEARNED_ROLES else start
    return head + content + END, start, end, flattener.attachments


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn; placeholders are left out of the text."""
    inner = formatted[len(TURN) : -len(END)]
    role, text = inner.split(BODY, 1)
    return unescape(role), unescape(PLACEHOLDER.sub("", text))


def text_part(text: Column) -> Column:
    """A column of ``parts`` that hold one text each."""
    return F.transform(
        F.array(text), lambda t: F.from_json(F.lit("{}"), PART).withField("type", F.lit("text")).withField("text", t)
    )


def format_turns(turns: DataFrame) -> DataFrame:
    """Format each turn (``role``, ``parts``).

    Adds ``formatted``, ``loss_start`` and ``loss_end`` (the characters of ``formatted`` that
    a model learns to write; equal if none), ``attachments`` and ``attachment_tokens``. Null
    parts are an empty turn, null roles an empty role. Parts without a type are text.
    """
    added = {
        "formatted": "string", "loss_start": "bigint", "loss_end": "bigint",
        "attachments": ATTACHMENTS, "attachment_tokens": "bigint",
    }
    turns = turns.drop(*added)
    kind = pa.list_(pa.struct([("type", pa.string()), ("reference", pa.string()), ("tokens", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, parts = batch["role"].to_pylist(), batch["parts"].to_pylist()
            texts, starts, ends, attached = [], [], [], []
            for role, own in zip(roles, parts):
                for out, value in zip((texts, starts, ends, attached), format_turn(role, own or [])):
                    out.append(value)
            tokens = [sum(a["tokens"] for a in own) for own in attached]
            columns = [
                pa.array(texts, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64()),
                pa.array(attached, kind), pa.array(tokens, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *added])

    schema = turns.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in added.items())).schema
    return turns.mapInArrow(run, schema)


class ConversationDigest:
    """Counts and checksums of one conversation, turn by turn."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.turns = self.loss_chars = self.formatted_chars = 0
        self.texts, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss_start: int, loss_end: int) -> None:
        role, text = read_turn(formatted)
        learned = unescape(PLACEHOLDER.sub("", formatted[loss_start:loss_end]))
        self.turns += 1
        self.texts.update(f"{role}\n{text}\n".encode())
        self.loss_chars += len(learned)
        self.loss.update(learned.encode())
        self.formatted_chars += len(formatted)

    def row(self) -> tuple:
        return (
            self.conv_id, self.turns, self.texts.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars
        )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and digest each conversation.

    Takes ``conv_id``, ``turn``, ``formatted``, ``loss_start`` and ``loss_end``. The turns of a
    conversation are read one after another in the order of ``turn`` (nulls first, equal ones
    by their text), so however long it is, a task holds one batch of them. Returns
    ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed for each
    turn), ``loss_chars`` and ``loss_sha256`` (of all learned text), and ``formatted_chars``.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def rows(done: list[ConversationDigest]) -> pa.RecordBatch:
        columns = zip(*(digest.row() for digest in done)) if done else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            columns = (batch[name].to_pylist() for name in ("conv_id", "formatted", "loss_start", "loss_end"))
            for conv_id, *turn in zip(*columns):
                if current is None or current.conv_id != conv_id:
                    if current:
                        done.append(current)
                    current = ConversationDigest(conv_id)
                current.add(*turn)
            yield rows(done)
        if current:
            yield rows([current])

    return (
        formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "formatted")
        .mapInArrow(
            run,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format plain-text conversations (``conv_id``, ``turn``, ``role``, ``text``) and digest them."""
    parts = turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    return conversation_digests(format_turns(parts))
