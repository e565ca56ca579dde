"""Chat formatting: conversations as marked-up text with a loss mask.

A declarative template names the markers, the roles that are trained on, and which role may
follow which. Turns of a conversation run through that state machine in order; each gives a
header, its text and a footer, every piece flagged for the loss. Markers inside texts are
escaped so that a reader can restore every text exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written. ``follows`` maps a state (the last role, "" at the start) to the
    roles allowed next; a turn outside it leaves the conversation invalid from there on."""

    tag: str = "turn"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",),
        "assistant": ("user", "tool"), "tool": ("assistant", "tool")})

    def header(self, role: str | None) -> str:
        return f"<{self.tag}>\n" if role is None else f"<{self.tag} {quote(role, safe='')}>\n"

    @property
    def footer(self) -> str:
        return f"</{self.tag}>\n"

    def escape(self, text: str) -> str:
        """Write ``<`` of a marker as ``\\l``; backslashes that stand before such a place are doubled."""
        if self.tag not in text and "\\l" not in text:
            return text
        text = re.sub(rf"(\\+)(?=l|</?{self.tag})", r"\1\1", text)
        return re.sub(rf"<(?=/?{self.tag})", r"\\l", text)

    def unescape(self, text: str) -> str:
        def back(m: re.Match) -> str:
            n = len(m[1])  # odd: the last backslash belongs to an escaped "<"
            return "\\" * (n // 2) + ("<" if n % 2 else "l")
        return re.sub(r"(\\+)l", back, text)


SEGMENTS = "array<struct<text:string,loss:boolean>>"
SEGMENTS_ARROW = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))


def format_turns(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Every turn as segments of the formatted text.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; returns ``conv_id``, ``turn``,
    ``segments`` (text and loss flag; their texts joined in order are the formatted
    conversation) and ``valid``: whether the roles up to this turn follow the template.
    Turns are ordered by ``turn``, then role and text, nulls first; repeated rows are turns of
    their own. Null texts are empty, a null role has a header without a name and is never
    valid. Turns of conversations that break the order are still returned, so that callers
    decide. Rows of one conversation stay together and in order, and stream through their task
    one batch at a time, so a conversation of any length needs no memory of its own.
    """
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                        F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, valid = object(), "", True
        for batch in batches:
            segments, verdicts = [], []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != conversation:
                    conversation, state, valid = conv_id, "", True
                valid = valid and role in template.follows.get(state, ())
                state = role
                loss = role in template.trained
                segments.append([{"text": template.header(role), "loss": False},
                                 {"text": template.escape(text or ""), "loss": loss},
                                 {"text": template.footer, "loss": False}])
                verdicts.append(valid)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array(segments, SEGMENTS_ARROW), pa.array(verdicts)],
                ["conv_id", "turn", "segments", "valid"])

    return ordered.mapInArrow(write, f"conv_id bigint, turn bigint, segments {SEGMENTS}, valid boolean")


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of each conversation, parsed from the output of ``format_turns``.

    Roles and texts are read from the formatted text, trained text from the segments under the
    loss mask. Relies on the order in which ``format_turns`` returns its rows, so apply it to
    that frame directly.
    """
    turn = re.compile(rf"<{template.tag}(?: ([^>]*))?>\n(.*)</{template.tag}>\n", re.S)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: _Digest | None = None
        for batch in batches:
            done = []
            for conv_id, segments, valid in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "segments", "valid"))):
                if current is None or conv_id != current.conv_id:
                    done += [current.row()] if current else []
                    current = _Digest(conv_id)
                role, text = turn.fullmatch("".join(s["text"] for s in segments)).groups()
                current.add(unquote(role or ""), template.unescape(text),
                            template.unescape("".join(s["text"] for s in segments if s["loss"])),
                            sum(len(s["text"]) for s in segments), valid)
            if done:
                yield pa.RecordBatch.from_pylist(done, DIGEST)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], DIGEST)

    return formatted.mapInArrow(read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                      "loss_sha256 string, formatted_chars bigint, valid boolean")


DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                    ("valid", pa.bool_())])


class _Digest:
    """Running counts and hashes of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss, self.chars, self.valid = conv_id, 0, 0, 0, True
        self.all, self.trained = hashlib.sha256(), hashlib.sha256()

    def add(self, role: str, text: str, trained: str, chars: int, valid: bool) -> None:
        self.turns += 1
        self.all.update(f"{role}\n{text}\n".encode())
        self.trained.update(trained.encode())
        self.loss += len(trained)
        self.chars += chars
        self.valid = valid

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.turns, "turns_sha256": self.all.hexdigest(),
                "loss_chars": self.loss, "loss_sha256": self.trained.hexdigest(),
                "formatted_chars": self.chars, "valid": self.valid}
