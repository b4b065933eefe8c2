"""Turns chat records of many layouts into one and formats them for training.

Records come as JSON text in whatever layout their source uses. The field paths of a record, such as
``messages[].role``, are sorted and hashed; the hash selects a declared mapping that says where
roles and texts are. The template marks each turn, and control strings inside texts are escaped so that
a text can neither end its own turn nor be lost: ``unescape`` gives it back exactly.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import re
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"
# Control strings of this template and of other common ones; none can appear in a formatted text by accident.
CONTROL = [BEGIN, END, "<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>"]
_HEADS = "|".join(re.escape(c[0]) + r"(?=\\*" + re.escape(c[1:]) + ")" for c in CONTROL)
_ESCAPE = re.compile(rf"(?:{_HEADS})")
_UNESCAPE = re.compile(r"(?:" + "|".join(re.escape(c[0]) + r"\\(?=\\*" + re.escape(c[1:]) + ")" for c in CONTROL) + ")")
TRAINED_ROLE = "assistant"


class Turn(NamedTuple):
    """One message: who speaks and what they say."""

    role: str
    text: str


class Layout(NamedTuple):
    """Where a record keeps its turns.

    ``turns`` lists (role, path) for fields that hold one turn each, or has one entry (role path, text
    path) below a list field named in ``each``. Paths in ``optional`` may be missing.
    """

    turns: tuple[tuple[str, str], ...]
    each: str = ""
    optional: tuple[str, ...] = ()


LAYOUTS = [
    Layout((("role", "content"),), each="messages"),
    Layout((("from", "value"),), each="conversations"),
    Layout((("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout((("system", "system"), ("user", "prompt"), ("assistant", "completion")), optional=("system",)),
    Layout((("system", "system"), ("user", "question"), ("assistant", "answer")), optional=("system",)),
    Layout((("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")), optional=("system", "input")),
]
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(value: Any, at: str = "") -> set[str]:
    """Paths of all leaves; the elements of a list share one path."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items())) if value else {at}
    if isinstance(value, list):
        return set().union(*(field_paths(v, at + "[]") for v in value)) if value else {at + "[]"}
    return {at}


def fingerprint(paths: Iterable[str]) -> str:
    """Hash of a record's layout, whatever the order of its fields."""
    return hashlib.md5("\n".join(sorted(paths)).encode()).hexdigest()


def registry(layouts: list[Layout] = LAYOUTS) -> dict[str, Layout]:
    """Layouts by fingerprint, one entry for each choice of optional fields."""
    found = {}
    for layout in layouts:
        if layout.each:
            role, text = layout.turns[0]
            found[fingerprint([f"{layout.each}[].{role}", f"{layout.each}[].{text}"])] = layout
            found[fingerprint([f"{layout.each}[]"])] = layout
            continue
        needed = [p for _, p in layout.turns if p not in layout.optional]
        for n in range(len(layout.optional) + 1):
            for chosen in itertools.combinations(layout.optional, n):
                found[fingerprint([*needed, *chosen])] = layout
    return found


def canonical_turns(record: Any, layouts: dict[str, Layout]) -> list[Turn] | None:
    """The record's turns in order, or None if its layout is unknown. Null texts are empty."""
    layout = layouts.get(fingerprint(field_paths(record)))
    if layout is None:
        return None
    text = lambda value: "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    if layout.each:
        role, path = layout.turns[0]
        found = [Turn(text(m[role]), text(m[path])) for m in record[layout.each]]
    else:
        found = [Turn(role, text(record[path])) for role, path in layout.turns if path in record]
        merged: list[Turn] = []
        for turn in found:
            if merged and merged[-1].role == turn.role:
                turn = Turn(turn.role, "\n\n".join(t for t in (merged.pop().text, turn.text) if t))
            merged.append(turn)
        return merged
    return [Turn(ROLES.get(t.role, t.role), t.text) for t in found]


def escape(text: str) -> str:
    """Put a backslash behind the first character of every control string, escaped ones included."""
    return _ESCAPE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _UNESCAPE.sub(lambda m: m[0][0], text)


def _role_name(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(name: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))


def render(turns: list[Turn]) -> tuple[str, list[int]]:
    """The formatted conversation, and the character ranges to train on (start, end, start, end, ...)."""
    parts, spans, at = [], [], 0
    for turn in turns:
        head, body = f"{BEGIN}{_role_name(turn.role)}\n", escape(turn.text)
        if turn.role == TRAINED_ROLE:
            spans += [at + len(head), at + len(head) + len(body)]
        parts.append(head + body + END + "\n")
        at += len(parts[-1])
    return "".join(parts), spans


def parse(formatted: str) -> list[Turn]:
    """The turns of a formatted conversation."""
    found = []
    for part in formatted.split(BEGIN)[1:]:
        role, _, rest = part.partition("\n")
        found.append(Turn(_read_role(role), unescape(rest[: -len(END) - 1])))
    return found


def format_records(records: DataFrame, record: str = "record", key: str = "conv_id", layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """One row per record: key, fingerprint, formatted text and loss_spans.

    Text that is no JSON, null, or of an unknown layout gives a null ``formatted``; its fingerprint (null
    without JSON) tells which mapping is missing. Other columns are not carried along.
    """
    rows = records.select(records[key].alias("key"), records[record].alias("record"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = registry(layouts)
        for batch in batches:
            prints, texts, spans = [], [], []
            for raw in batch.column("record").to_pylist():
                try:
                    value = json.loads(raw)
                except (TypeError, ValueError):
                    value = None
                turns = canonical_turns(value, known) if value is not None else None
                prints.append(fingerprint(field_paths(value)) if value is not None else None)
                text, span = render(turns) if turns is not None else (None, None)
                texts.append(text)
                spans.append(span)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(prints, pa.string()), pa.array(texts, pa.string()), pa.array(spans, pa.list_(pa.int32()))],
                names=["key", "fingerprint", "formatted", "loss_spans"],
            )

    kind = rows.schema["key"].dataType.simpleString()
    formatted = rows.mapInArrow(convert, f"key {kind}, fingerprint string, formatted string, loss_spans array<int>")
    return formatted.withColumnRenamed("key", key)


def records(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One JSON record of messages per conversation, from rows with its key, turn, role and text.

    Messages are in order of turn (null first), then role and text. Null roles and texts are empty. All rows without a
    key make one conversation.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    messages = turns.groupBy(key).agg(F.sort_array(F.collect_list(message)).alias("m"))
    return messages.select(
        key, F.to_json(F.struct(F.transform("m", lambda x: F.struct(x["role"], x["content"])).alias("messages"))).alias("record")
    )


def read_back(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """Counts and digests of what formatted conversations hold, to compare with their source.

    Per row: the key, n_turns, turns_sha256 (role, line break, text, line break per turn), loss_chars,
    loss_sha256 (all text under the loss mask) and formatted_chars.
    """
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    rows = formatted.select(formatted[key].alias("key"), "formatted", "loss_spans").where("formatted is not null")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist(), strict=True):
                turns = parse(text)
                loss = "".join(unescape(text[a:b]) for a, b in zip(spans[::2], spans[1::2], strict=True))
                out.append((len(turns), sha("".join(f"{t.role}\n{t.text}\n" for t in turns)), len(loss), sha(loss), len(text)))
            columns = list(zip(*out, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *arrays], names=["key", *names])

    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return rows.mapInArrow(digest, schema).withColumnRenamed("key", key)
