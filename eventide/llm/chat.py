"""Chat transcripts for training, rebuilt from event logs.

A chat service logs what happens to a message: streamed deltas append to it,
an edit replaces it, and regenerating it starts it over.  The log is grouped
by message and sorted by sequence number, and the deltas since the last edit or
regeneration give the final text.  Each message becomes one turn of the
template, so a conversation of any length is a run of rows, never one value.

``<|im_start|>`` role, newline, text, ``<|im_end|>``, newline make a turn.
Control strings inside a text are escaped: a backslash is doubled, and a
backslash with a digit stands for a control string.

Defined cases: null texts and roles are empty; a message without deltas keeps
its last edit, or is empty; events with equal sequence numbers apply in the
order of kind and text; events logged twice as equal rows apply once; messages
are ordered by ``turn`` and, within one, by ``variant``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


BEGIN, END = "<|im_start|>", "<|im_end|>"
#: Strings that steer a model and must not come from a text.
CONTROL = [BEGIN, END, "<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>", "\n"]
LEARNED_ROLE = "assistant"
MESSAGE = ["conv_id", "turn", "variant"]

_TURN = re.compile(re.escape(BEGIN) + "([^\n]*)\n(.*)" + re.escape(END) + "\n", re.DOTALL)


def escape(text: Column, control: list[str]) -> Column:
    """Replace every control string by a backslash and its number."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for number, string in enumerate(control):
        text = F.replace(text, F.lit(string), F.lit(f"\\{number}"))
    return text


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"\\(.)", lambda m: "\\" if m[1] == "\\" else CONTROL[int(m[1])], text)


def final_messages(events: DataFrame) -> DataFrame:
    """Fold ``events`` (``MESSAGE`` columns, ``seq``, ``kind``, ``role``, ``text``) into one row per message."""
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy(*MESSAGE).agg(F.max_by("role", "seq").alias("role"),
                                          F.sort_array(F.collect_set(event)).alias("events"))
    begins = F.transform("events", lambda e, i: F.when(e["kind"] != "delta", i + 1).otherwise(1))
    valid = F.slice("events", F.array_max(begins), F.size("events"))
    return folded.select(*MESSAGE, F.coalesce("role", F.lit("")).alias("role"),
                         F.array_join(F.transform(valid, lambda e: e["text"]), "").alias("text"))


def format_conversations(events: DataFrame) -> DataFrame:
    """One formatted turn per message, with the span that a model learns from.

    Returns the ``MESSAGE`` columns, ``formatted``, and ``loss_begin`` and
    ``loss_end``, code points of ``formatted``; both are null for turns that
    are context only.
    """
    head = F.concat(F.lit(BEGIN), escape(F.col("role"), CONTROL), F.lit("\n"))
    learned = F.col("role") == LEARNED_ROLE
    turns = final_messages(events).select(*MESSAGE, learned.alias("learned"), head.alias("head"),
                                          escape(F.col("text"), CONTROL[:-1]).alias("body"))
    begin = F.length("head")
    return turns.select(*MESSAGE, F.concat("head", "body", F.lit(END + "\n")).alias("formatted"),
                        F.when(F.col("learned"), begin).alias("loss_begin"),
                        F.when(F.col("learned"), begin + F.length("body")).alias("loss_end"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation says, as digests.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role and text of
    each turn, a newline after either), ``loss_chars`` and ``loss_sha256`` (of
    the text inside the loss spans) and ``formatted_chars``.  Turns stream
    through in order; a task holds one batch of them and two running digests.
    """
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        own = None

        def closed() -> pa.RecordBatch:
            key, turns, said, chars, learned, length = own
            return pa.RecordBatch.from_pylist(
                [dict(zip(names, (key, turns, said.hexdigest(), chars, learned.hexdigest(), length)))], schema)

        for batch in batches:
            schema = pa.schema([batch.schema.field("conv_id"), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                                ("formatted_chars", pa.int64())])
            for row in batch.to_pylist():
                if own is None or own[0] != row["conv_id"]:
                    if own is not None:
                        yield closed()
                    own = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = row["formatted"]
                role, said = map(unescape, _TURN.fullmatch(text).groups())
                own[1] += 1
                own[2].update(f"{role}\n{said}\n".encode())
                if row["loss_begin"] is not None:
                    learned = unescape(text[row["loss_begin"]:row["loss_end"]])
                    own[3] += len(learned)
                    own[4].update(learned.encode())
                own[5] += len(text)
        if own is not None:
            yield closed()

    schema = (f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, "
              "loss_chars long, loss_sha256 string, formatted_chars long")
    return (formatted.repartition("conv_id").sortWithinPartitions(*MESSAGE)
            .select("conv_id", "formatted", "loss_begin", "loss_end").mapInArrow(digested, schema))
