"""Chat formatting by any template, with the place of each turn found by rendering.

A template is a function from a list of (role, text) turns to one string; nothing else is known of it.
Each prefix of a conversation is rendered and compared with the one before: what is new belongs to the
last turn, and a turn rendered with one placeholder character shows where its text begins and ends. A
template that changes earlier output when a turn is added rewrites history; its conversations get no spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]
#: A private-use character stands for a text while its place is sought.
PLACEHOLDER = ""
_CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")
_TURN = re.compile(r"<s>(.*?)\[INST\](.*?)\[/INST\]</s>", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash inside every control string, escaped ones included, so that none is left in the text."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(r"\1\2\3", text)


def marked_turns(turns: Turns) -> str:
    """The default template: ``<s>role[INST]text[/INST]</s>`` for each turn."""
    return "".join(f"<s>{escape(role)}[INST]{escape(text)}[/INST]</s>" for role, text in turns)


def read_turns(formatted: str) -> Turns:
    """The turns that :func:`marked_turns` was given."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def text_spans(turns: Turns, render: Callable[[Turns], str]) -> tuple[str, list[tuple[int, int]] | None]:
    """The rendered conversation and where each turn's text stands in it; no spans if the template rewrites history."""
    before, spans = render([]), []
    for n in range(1, len(turns) + 1):
        now, held = render(turns[:n]), render([*turns[: n - 1], (turns[n - 1][0], PLACEHOLDER)])
        start = held.find(PLACEHOLDER, len(before))
        if not now.startswith(before) or not held.startswith(before) or start < 0 or now[:start] != held[:start]:
            return render(turns), None
        spans.append((start, len(now) - (len(held) - start - 1)))
        before = now
    return before, spans


def format_conversations(
    conversations: DataFrame, render: Callable[[Turns], str] = marked_turns, learn: str = "assistant",
    key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """``key``, ``formatted``, ``loss_spans`` (``start``, ``end`` of each text of role ``learn``) and ``rewrites``.

    Rows are ordered by turn, then role and text; null roles and texts are empty; repeated rows are turns of
    their own; rows without a key form one conversation. ``rewrites`` tells that the template changed earlier
    output; ``loss_spans`` is then null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(own: object, turns: Turns) -> dict:
            formatted, spans = text_spans(turns, render)
            loss = None if spans is None else [{"start": a, "end": b} for (a, b), (r, _) in zip(spans, turns, strict=True) if r == learn]
            return {key: own, "formatted": formatted, "loss_spans": loss, "rewrites": spans is None}

        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        schema = pa.schema([(key, pa.int64()), ("formatted", pa.string()), ("loss_spans", pa.list_(span)), ("rewrites", pa.bool_())])
        current, turns, done = None, [], []
        for batch in batches:
            for own, r, t in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if turns and own != current:
                    done.append(row(current, turns))
                    turns = []
                current = own
                turns.append((r or "", t or ""))
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if turns:
            yield pa.RecordBatch.from_pylist([row(current, turns)], schema)

    ordered = conversations.repartition(key).sortWithinPartitions(key, turn, role, text)
    ordered = ordered.select(F.col(key).cast("long").alias(key), role, text)
    return ordered.mapInArrow(run, f"`{key}` long, formatted string, loss_spans array<struct<start int, end int>>, rewrites boolean")


def conversation_digests(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """What the formatted conversations of the default template hold, read back: turns, and text under the loss spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [key, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        digest = lambda s: sha256(s.encode()).hexdigest()
        for batch in batches:
            rows = []
            for own, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                turns, loss = read_turns(text), "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                rows.append((own, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss), len(text)))
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    kinds = f"`{key}` long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select(key, "formatted", "loss_spans").mapInArrow(run, kinds)
