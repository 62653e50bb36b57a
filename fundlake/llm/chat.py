"""Chat formatting: conversations as marked text with a loss flag per segment.

A declarative template names the marks, the roles whose text is learnt, and which
role may follow which.  A finite-state machine over the roles checks the order of
turns while the segments are emitted.  Marks that occur inside a text are
escaped, so that ``parse`` gives back every turn exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class Template:
    """A turn reads ``### role: text</turn>`` and a line break.

    ``follows`` maps a state (``start`` or the last role) to the roles that may
    come next; a conversation must stop after one of the ``final`` roles.
    """

    opening: str = "### "
    closing: str = "</turn>"
    learnt: frozenset[str] = frozenset({"assistant"})
    final: frozenset[str] = frozenset({"assistant"})
    follows: Mapping[str, Sequence[str]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def escape(self, text: str, *more: str) -> str:
        """Puts a backslash before every backslash and every mark."""
        marks = ("\\", self.opening.strip(), self.closing, *more)
        return re.sub("|".join(map(re.escape, marks)), lambda m: "\\" + m[0], text)

    def segments(self, turns: Sequence[tuple[str, str]]) -> tuple[list[tuple[str, bool]], bool]:
        """Segments as (text, learnt), and whether the roles come in a valid order."""
        out, state, valid = [], START, True
        for role, text in turns:
            valid = valid and role in self.follows.get(state, ())
            state = role
            out += [(f"{self.opening}{self.escape(role, ':')}: ", False),
                    (self.escape(text), role in self.learnt),
                    (f"{self.closing}\n", False)]
        return out, valid and state in self.final

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """The (role, text) turns of a formatted conversation."""
        first, rest = re.escape(self.closing[0]), re.escape(self.closing[1:])
        turn = re.compile(rf"{re.escape(self.opening)}((?:[^\\:]|\\.)*): "
                          rf"((?:[^\\{first}]|\\.|{first}(?!{rest}))*+){first}{rest}\n", re.S)
        turns, at = [], 0
        while at < len(formatted):
            found = turn.match(formatted, at)
            if not found:
                raise ValueError(f"no turn at character {at}")
            turns.append((unescape(found[1]), unescape(found[2])))
            at = found.end()
        return turns


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


SEGMENTS = "array<struct<text:string,learnt:boolean>>"


def format_conversations(rows: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per ``conv_id``: its ``segments`` in order, and ``valid``.

    ``rows`` holds ``conv_id``, ``turn``, ``role`` and ``text``.  Turns come in the
    order of ``turn`` (null first), ties by role and text; repeated rows are
    turns of their own.  A null role or text counts as empty.  A conversation
    whose roles break the order is formatted all the same and marked not valid.
    A conversation is one text in the end, so its turns meet in one row.
    """
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("text", pa.string()), ("learnt", pa.bool_())]))
        for batch in batches:
            made = [template.segments([(t["role"], t["text"]) for t in c]) for c in batch["turns"].to_pylist()]
            segments = [[{"text": text, "learnt": learnt} for text, learnt in s] for s, _ in made]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(segments, kind), pa.array([v for _, v in made], pa.bool_())],
                ["conv_id", "segments", "valid"])

    key = turns.schema["conv_id"].dataType.simpleString()
    return turns.mapInArrow(emit, f"conv_id {key}, segments {SEGMENTS}, valid boolean")


def read_back(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Digests of what the formatted conversations say once they are parsed again.

    ``turns_sha256`` covers role, line break, text and line break of each turn;
    ``loss_chars`` and ``loss_sha256`` the unescaped text under the loss flags.
    """
    sha = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for segments in batch["segments"].to_pylist():
                whole = "".join(s["text"] for s in segments)
                turns = template.parse(whole)
                loss = "".join(unescape(s["text"]) for s in segments if s["learnt"])
                rows.append((len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss), len(whole)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], *(pa.array(c, k) for c, k in zip(columns, kinds)), batch["valid"]],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"])

    key = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(digest, f"conv_id {key}, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long, valid boolean")
