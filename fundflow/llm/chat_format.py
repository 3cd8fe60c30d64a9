"""Chat formatting: event logs are folded into final messages and rendered for training.

A log holds one row per event.  Events are dealt out by conversation and sorted by turn and
sequence; streamed deltas, edits and regenerations fold into the turn's final text.  Rendering marks
turns with control strings, and breaks up control strings inside of texts so that they can be
restored.  A task holds one message at a time, however long its conversation is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<|im_start|>", "\n", "<|im_end|>\n"
# Control strings of common chat templates; none may reach a tokenizer from inside of a text.
CONTROLS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
LEARNED_ROLE = "assistant"

_TAILS = "|".join(sorted({re.escape(c[1:]) for c in CONTROLS}))
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_TAILS})")
_BROKEN = re.compile(rf"([<\[])\\(\\*)(?={_TAILS})")
_MESSAGE = "conv_id long, turn long, role string, formatted string, loss_start int, loss_end int"


def escape(text: str) -> str:
    """``text`` with a backslash after the first character of every control string."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _BROKEN.sub(r"\1\2", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def render(role: str, text: str) -> tuple[str, int, int]:
    """A formatted message and the code points in it that count for the loss (none but for assistants)."""
    head, body = START + _escape_role(role) + BODY, escape(text)
    learned = len(body) if role == LEARNED_ROLE else 0
    return head + body + END, len(head), len(head) + learned


def parse(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted message."""
    role, _, body = formatted.removeprefix(START).partition(BODY)
    return _unescape_role(role), unescape(body.removesuffix(END))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    chars = 0
    for row in rows:
        held.append(row)
        chars += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= size or chars > 4_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _folded(events: Iterator[tuple]) -> Iterator[tuple]:
    """Final messages (conv_id, turn, role, text) of sorted events (conv_id, turn, seq, kind, role, text)."""
    key, role, parts = None, "", []
    for conv_id, turn, _, kind, event_role, text in events:
        if key is not None and (key != (conv_id, turn) or kind in (None, "message")):
            yield *key, role, "".join(parts)
            key = None
        if key is None:
            key, role, parts = (conv_id, turn), event_role or "", []
        if kind in ("edit", "regenerate"):
            parts = []
        parts.append(text or "")
    if key is not None:
        yield *key, role, "".join(parts)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("formatted", pa.string()),
                        ("loss_start", pa.int32()), ("loss_end", pa.int32())])
    return _batches(((conv_id, turn, role, *render(role, text)) for conv_id, turn, role, text in _folded(_rows(batches))), schema)


def format_conversations(events: DataFrame) -> DataFrame:
    """(conv_id, turn, role, formatted, loss_start, loss_end): a row per final message, in order.

    Joined by turn, the formatted messages are the training text; the loss counts the code points
    from loss_start to loss_end.  ``events`` has conv_id, turn, role and text, and may have kind
    and seq.  A ``message`` (or null) is a message of its own, ``delta`` adds to the turn's text,
    ``edit`` replaces it and ``regenerate`` starts it anew.  Null texts and roles count as empty,
    null turns come first, and rows without a conversation form one.  Rows of equal turn and seq
    are taken by role and text, so repeated messages stay and the order never depends on chance.
    """
    kind = F.col("kind") if "kind" in events.columns else F.lit(None)
    seq = F.col("seq") if "seq" in events.columns else F.lit(0)
    rows = events.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         seq.cast("long").alias("seq"), kind.cast("string").alias("kind"), "role", "text")
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "seq", "role", "text")
            .mapInArrow(_format, _MESSAGE))


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def conversations() -> Iterator[tuple]:
        current, seen = None, False
        n = loss_chars = chars = 0
        turns, loss = sha256(), sha256()
        for conv_id, _, _, formatted, start, end in _rows(batches):
            if seen and conv_id != current:
                yield current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars
                n = loss_chars = chars = 0
                turns, loss = sha256(), sha256()
            current, seen = conv_id, True
            role, text = parse(formatted)
            learned = unescape(formatted[start:end])
            turns.update(f"{role}\n{text}\n".encode())
            loss.update(learned.encode())
            n, loss_chars, chars = n + 1, loss_chars + len(learned), chars + len(formatted)
        if seen:
            yield current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    return _batches(conversations(), schema)


def format_audit(formatted: DataFrame) -> DataFrame:
    """What the formatted messages say when parsed again: a row of counts and digests per conversation.

    Takes the rows of ``format_conversations`` as they come, each conversation's in one partition.
    ``turns_sha256`` covers role, line break, text, line break of every turn; ``loss_sha256`` all
    text that counts for the loss.
    """
    return formatted.mapInArrow(_read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                            "loss_sha256 string, formatted_chars long")
