"""Conversations as training text, with the spans that a model learns from.

The format is a template (see :mod:`cadenza.llm.chat_template`).  Texts can hold the very strings that mark
turns.  They are escaped, so no text can end its turn or start another, and reading a formatted
conversation gives back its roles and texts exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.chat_template import compile_template

#: Turns between control strings; assistants' texts are to be learnt.
TEMPLATE = """{% for message in messages %}<|im_start|>{{ message.role | header }}
{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}{% else %}{{ message.text | escape }}{% endif %}<|im_end|>
{% endfor %}{% if add_generation_prompt %}<|im_start|>assistant
{% endif %}"""
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    """``text`` without ``<|``, which starts every control string: a backslash goes between, one more where some are."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_header(text: str) -> str:
    """As :func:`escape`, and in one line."""
    return escape(text).replace("\\", "\\\\").replace("\n", "\\n")


def unescape_header(text: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text))


FILTERS = {"escape": escape, "header": escape_header}


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a conversation in the format of ``TEMPLATE``."""
    turns, at = [], 0
    for m in _TURN.finditer(formatted):
        if m.start() != at:
            break
        turns.append((unescape_header(m[1]), unescape(m[2])))
        at = m.end()
    if at != len(formatted):
        raise ValueError(f"no turn at character {at}")
    return turns


def format_conversations(turns: DataFrame, template: str = TEMPLATE, add_generation_prompt: bool = False) -> DataFrame:
    """``conv_id``, ``formatted`` and ``learn``, the spans of ``formatted`` (start, end) that a model learns from.

    ``turns`` has a row for each turn: ``conv_id``, ``turn``, ``role`` and ``text``.  Turns go by number, those without one first,
    equal ones by role and text; repeated rows are turns of their own.  Null roles and texts count as empty.
    Other columns are left out, and an empty table gives no rows.  A conversation is one row of the result, so one
    task holds all of it.
    """
    render = compile_template(template, FILTERS, add_generation_prompt=add_generation_prompt)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [render({"messages": m.as_py()}) for m in batch.column("messages")]
            spans = [[{"start": a, "end": b} for a, b in learn] for _, learn in pages]
            yield pa.record_batch({"conv_id": batch.column("conv_id"), "formatted": pa.array([text for text, _ in pages], "string"),
                                   "learn": pa.array(spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})))})

    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", *text))).alias("messages"))
    return whole.mapInArrow(write, "conv_id long, formatted string, learn array<struct<start: int, end: int>>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say when they are read back: turns, learnt text and their SHA-256 digests."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, learn in zip(*(batch.column(c) for c in ("conv_id", "formatted", "learn"))):
                text = text.as_py()
                turns = read_turns(text)
                learnt = "".join(unescape(text[s["start"]:s["end"]]) for s in learn.as_py())
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append({"conv_id": conv_id.as_py(), "n_turns": len(turns), "turns_sha256": _sha256(whole),
                             "loss_chars": len(learnt), "loss_sha256": _sha256(learnt), "formatted_chars": len(text)})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return formatted.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
