"""Format conversations as training text, by a declared template.

A ``Template`` says how a turn is written, which roles may follow which, and whose texts the model
is trained on. The turns of a conversation pass through that state machine in order, and each
comes out as segments of text with a loss flag. Control strings inside roles and texts are escaped,
reversibly, so the output can be read back exactly (``read_turn``).

Conversations are brought together by key and sorted, then handled turn by turn: a task keeps the
state of one conversation, never its texts, however long it is. Turns of equal number are ordered
by role and text. Null roles and texts count as empty; a null conversation key is a key of its own. A turn
without a role is an error, and what follows it is judged as a beginning.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Template:
    """``follows`` maps a role to those that may come next; '' stands for the beginning."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)
    learned: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not (self.begin.startswith("<|") and self.end.startswith("<|")):
            raise ValueError("control strings begin with <|, which is what texts can't hold once escaped")


CHAT = Template()


def escape(text: str) -> str:
    """One more backslash between ``<`` and ``|``, so that no ``<|`` is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def write_turn(role: str, text: str, template: Template) -> list[dict]:
    """Segments of one turn. A role stays on its line: its line ends and backslashes are escaped too."""
    name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    return [{"text": f"{template.begin}{name}\n", "loss": False}, {"text": escape(text), "loss": role in template.learned},
            {"text": f"{template.end}\n", "loss": False}]


def read_turn(turn: str, template: Template) -> tuple[str, str]:
    """Role and text of a turn, from its formatted text."""
    name, line, rest = turn.removeprefix(template.begin).partition("\n")
    text, end, after = rest.partition(template.end)
    if not (turn.startswith(template.begin) and line and end and after == "\n"):
        raise ValueError("not a formatted turn")
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name)), unescape(text)


def format_conversations(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str, template: Template = CHAT) -> DataFrame:
    """``(conv_id, position, segments, error)``, a row for each turn, conversations together and in order.

    ``error`` says why a turn can't follow the one before, or that the last can't be the last; else it is null.
    """
    ordered = turns.select(*[turns[c].alias(n) for c, n in ((id_col, "conv_id"), (turn_col, "turn"), (role_col, "role"), (text_col, "text"))])
    kind = ordered.schema["conv_id"].dataType.simpleString()
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = f"conv_id {kind}, position long, segments array<struct<text:string,loss:boolean>>, error string"

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key, before, position = None, None, "", 0
        for batch in batches:
            out = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                role = role or ""
                if held is None or conv != key:
                    out += _closed(held, before, template)
                    key, before, position = conv, "", 0
                else:
                    out.append(held)
                fits = role in template.follows.get(before, ())
                held = {"conv_id": conv, "position": position, "segments": write_turn(role, text or "", template),
                        "error": None if fits else f"{role or 'no role'} after {before or 'the beginning'}"}
                before, position = role, position + 1
            yield _batch(out, batch.schema.field("conv_id").type)
        if held:
            yield _batch(_closed(held, before, template), batch.schema.field("conv_id").type)

    return ordered.mapInArrow(formatted, schema)


def _closed(last: dict | None, role: str, template: Template) -> list[dict]:
    """A conversation's last turn, which has to be one that may be the last."""
    if last and role not in template.last and not last["error"]:
        last["error"] = f"ends after {role}"
    return [last] if last else []


def _batch(rows: list[dict], key: pa.DataType) -> pa.RecordBatch:
    segment = pa.struct([("text", pa.string()), ("loss", pa.bool_())])
    return pa.RecordBatch.from_pylist(rows, pa.schema([("conv_id", key), ("position", pa.int64()), ("segments", pa.list_(segment)), ("error", pa.string())]))


def digest_conversations(formatted: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per conversation, read back from ``format_conversations``' output as it comes.

    ``turns_sha256`` covers role, line end, text, line end of all turns, ``loss_sha256`` all text
    under the loss mask, both unescaped; ``valid`` tells whether no turn has an error.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean"

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, every, loss = None, None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["position"] == 0:
                    if now:
                        done.append(now | {"turns_sha256": every.hexdigest(), "loss_sha256": loss.hexdigest()})
                    now = {"conv_id": row["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "valid": True}
                    every, loss = hashlib.sha256(), hashlib.sha256()
                turn = "".join(s["text"] for s in row["segments"])
                role, text = read_turn(turn, template)
                every.update(f"{role}\n{text}\n".encode())
                learned = "".join(unescape(s["text"]) for s in row["segments"] if s["loss"])
                loss.update(learned.encode())
                now["n_turns"] += 1
                now["loss_chars"] += len(learned)
                now["formatted_chars"] += len(turn)
                now["valid"] &= row["error"] is None
            yield _summary(done, batch.schema.field("conv_id").type)
        if now:
            yield _summary([now | {"turns_sha256": every.hexdigest(), "loss_sha256": loss.hexdigest()}], batch.schema.field("conv_id").type)

    return formatted.mapInArrow(digested, schema)


def _summary(rows: list[dict], key: pa.DataType) -> pa.RecordBatch:
    kinds = {"conv_id": key, "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64(), "valid": pa.bool_()}
    return pa.RecordBatch.from_pylist(rows, pa.schema(kinds.items()))
