"""Turning conversations of many layouts into one training format.

A record's layout is recognised by its fingerprint, a hash of its nested field paths, which
selects a declarative mapping to canonical turns of role and text. Every turn is then
formatted by itself, so a conversation of any length needs no more memory than its longest
turn. Control strings inside a text are escaped reversibly: in a run of pipes after "<",
one more pipe is added, so only the template itself can write its marks.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

# Layouts by an example of their paths. "each" is the list of turns; without it the record is
# one turn, or has a fixed turn for each pair of role and path.
LAYOUTS = [
    {"paths": ["role", "text"], "role": "role", "text": "text"},
    {"paths": ["from", "value"], "role": "from", "text": "value"},
    {"paths": ["role", "content"], "role": "role", "text": "content"},
    {"paths": ["messages[].content", "messages[].role"], "each": "messages", "role": "role", "text": "content"},
    {"paths": ["conversations[].from", "conversations[].value"], "each": "conversations", "role": "from", "text": "value"},
    {"paths": ["completion", "prompt"], "turns": [("user", ["prompt"]), ("assistant", ["completion"])]},
    {"paths": ["prompt", "response"], "turns": [("user", ["prompt"]), ("assistant", ["response"])]},
    {"paths": ["instruction", "output"], "turns": [("user", ["instruction"]), ("assistant", ["output"])]},
    {"paths": ["input", "instruction", "output"], "turns": [("user", ["instruction", "input"]), ("assistant", ["output"])]},
]


def field_paths(value: object, path: str = "") -> set[str]:
    """Nested field paths of a JSON value; list items share one path."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def fingerprint(paths: set[str] | list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


BY_FINGERPRINT = {fingerprint(layout["paths"]): layout for layout in LAYOUTS}


def canonical_turns(record: dict) -> list[tuple[str, str]] | None:
    """(role, text) turns of a record, or None if no layout has its fingerprint. Nulls are empty."""
    layout = BY_FINGERPRINT.get(fingerprint(field_paths(record)))
    if layout is None:
        return None
    if "turns" in layout:
        return [(role, "\n".join(record[p] for p in paths if record[p])) for role, paths in layout["turns"]]
    items = record[layout["each"]] if "each" in layout else [record]
    pairs = [(item.get(layout["role"]) or "", item.get(layout["text"]) or "") for item in items]
    return [(ROLES.get(role, role), text) for role, text in pairs]


def escape(text: str) -> str:
    return re.sub(r"<(\|+)", r"<\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\|+)\|", r"<\1", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, and where in it the trained text begins and ends (equal for none)."""
    head = f"{START}{escape(role)}\n"
    body = escape(text)
    trained = len(body) if role == TRAINED_ROLE else 0
    return f"{head}{body}{END}\n", len(head), len(head) + trained


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text read back from a formatted turn. A role has no line end."""
    role, _, text = formatted[len(START) : -len(END) - 1].partition("\n")
    return unescape(role), unescape(text)


def format_records(records: DataFrame) -> DataFrame:
    """One row per turn of ``records`` (conversation, place, record as JSON).

    Returns conversation, place, ``item`` (the turn's number in its record), ``formatted``, and
    the trained characters ``loss_start`` to ``loss_end``. A record that is null, no JSON object
    or of unknown layout gives one row with null ``formatted``, so that none is lost unseen.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conversation, place, record in zip(*(c.to_pylist() for c in batch.columns)):
                try:
                    value = json.loads(record or "null")
                except ValueError:
                    value = None
                turns = canonical_turns(value) if isinstance(value, dict) else None
                if turns is None:
                    rows.append((conversation, place, 0, None, None, None))
                for item, (role, text) in enumerate(turns or []):
                    rows.append((conversation, place, item, *format_turn(role.replace("\n", " "), text)))
            columns = list(zip(*rows)) or [[]] * 6
            types = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["conversation", "place", "item", "formatted", "loss_start", "loss_end"]
    schema = "conversation long, place long, item int, formatted string, loss_start long, loss_end long"
    return records.select("conversation", "place", "record").mapInArrow(convert, schema)


def summarise(formatted: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted turns: counts and digests.

    ``turns_sha256`` covers role, line end, text, line end of each turn; ``loss_sha256`` the
    unescaped text under the loss mask. Turns arrive sorted and are hashed as they come, so a
    long conversation is never held as a whole.
    """

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sums = None, None
        done: list[tuple] = []

        def finish() -> None:
            if sums is not None:
                done.append((current, sums[0], sums[1].hexdigest(), sums[2], sums[3].hexdigest(), sums[4]))

        def table() -> pa.RecordBatch:
            columns = list(zip(*done)) or [[]] * 6
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            for conversation, turn, start, end in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if sums is None or conversation != current:
                    finish()
                    current, sums = conversation, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                if turn is None:
                    continue
                role, text = parse_turn(turn)
                trained = unescape(turn[start:end])
                sums[0] += 1
                sums[1].update(f"{role}\n{text}\n".encode())
                sums[2] += len(trained)
                sums[3].update(trained.encode())
                sums[4] += len(turn)
            yield table()
            done.clear()
        finish()
        yield table()

    names = ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = (
        "conversation long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return (
        formatted.repartition("conversation").sortWithinPartitions("conversation", "place", "item", "formatted")
        .select("conversation", "formatted", "loss_start", "loss_end").mapInArrow(read_back, schema)
    )
