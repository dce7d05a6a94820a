"""Rebuild conversations from their event logs and format them for training.

A log row is one event of a turn: ``append`` adds a streamed piece of text, ``edit`` replaces what the
turn said so far, and ``regenerate`` throws it away so that later pieces start anew.  Spark brings the
events of a turn together in order and folds them into the final message.  Messages are then rendered
one by one, in order, so that no task ever holds a whole conversation.

A rendered turn is ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line feed.  Marks start
with ``<|``; wherever a text has ``<``, any number of backslashes and ``|``, one backslash is added,
so no text can forge a mark and taking one away restores it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``conv_id, turn, role, text`` of logs with ``conv_id, turn, seq, event, role, text``.

    Events of a turn apply in the order of ``seq``; ties go by event, role and text.  A null event counts
    as ``append``, a null text as empty.  The role is that of the last event that has one.
    """
    log = F.array_sort(
        F.collect_list(
            F.struct(
                "seq",
                F.coalesce("event", F.lit("append")).alias("event"),
                "role",
                F.coalesce("text", F.lit("")).alias("text"),
            )
        )
    )
    step = lambda said, e: F.when(e["event"] == "append", F.concat(said, F.array(e["text"]))).when(
        e["event"] == "edit", F.array(e["text"])
    ).otherwise(F.array().cast("array<string>"))
    return (
        events.groupBy("conv_id", "turn")
        .agg(log.alias("log"))
        .select(
            "conv_id",
            "turn",
            F.aggregate("log", F.lit(None).cast("string"), lambda r, e: F.coalesce(e["role"], r)).alias("role"),
            F.array_join(F.aggregate("log", F.array().cast("array<string>"), step), "").alias("text"),
        )
    )


def as_events(messages: DataFrame) -> DataFrame:
    """Plain messages as logs of one event per turn; rows that share a turn number become turns of their own."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return messages.select(
        "conv_id",
        F.row_number().over(order).cast("long").alias("turn"),
        F.lit(0).cast("long").alias("seq"),
        F.lit("append").alias("event"),
        "role",
        "text",
    )


def render(messages: DataFrame) -> DataFrame:
    """Messages with ``rendered`` and the loss mask: ``loss_start`` and ``loss_end`` inside ``rendered``.

    Only what an assistant says is trained on; other turns have an empty mask at 0.
    """
    head = F.concat(F.lit(START), escape(F.coalesce("role", F.lit(""))), F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    trained = F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False))
    return messages.select(
        "conv_id",
        "turn",
        F.concat(head, body, F.lit(END)).alias("rendered"),
        F.when(trained, F.length(head)).otherwise(0).cast("long").alias("loss_start"),
        F.when(trained, F.length(head) + F.length(body)).otherwise(0).cast("long").alias("loss_end"),
    )


def parse(rendered: str) -> tuple[str, str]:
    """Role and text of a rendered turn."""
    if not rendered.startswith(START) or not rendered.endswith(END):
        raise ValueError("a turn has to stand between its marks")
    role, _, text = rendered[len(START) : -len(END)].partition("\n")
    return unescape(role), unescape(text)


def read_back(rendered: DataFrame) -> DataFrame:
    """Digests of every conversation as read from its rendered turns.

    Turns are sorted inside partitions and hashed as they come, however long a conversation is.
    """
    schema = (
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in schema.split(", ")]
        open_id, state = None, None

        def row() -> list:
            turns, all_text, chars, loss, size = state
            return [open_id, turns, all_text.hexdigest(), chars, loss.hexdigest(), size]

        for part in parts:
            done = []
            for conv, text, start, end in zip(*(part.column(c).to_pylist() for c in ("conv_id", "rendered", "loss_start", "loss_end"))):
                if state is None or conv != open_id:
                    if state:
                        done.append(row())
                    open_id, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, said = parse(text)
                loss = unescape(text[start:end])
                state[0] += 1
                state[1].update(f"{role}\n{said}\n".encode())
                state[2] += len(loss)
                state[3].update(loss.encode())
                state[4] += len(text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
        if state:
            ids = pa.array([open_id], pa.int64())
            yield pa.RecordBatch.from_arrays([ids, *(pa.array([v]) for v in row()[1:])], names=names)

    return (
        rendered.repartition("conv_id").sortWithinPartitions("conv_id", "turn").mapInArrow(run, schema)
    )


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format whole conversations (``conv_id, turn, role, text``) and digest what can be read back."""
    return read_back(render(fold_events(as_events(messages))))
