"""Conversations as training text in windows of limited length.

Prefix sums of the turns' lengths cut a conversation into spans of whole turns.
A span's window starts with the system turn and repeats a little history. Only
the assistant's texts of the span itself are targets, so each is learned once.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.stage import WORD
from tallyspark.operators.ordered import running_sum

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|nl|>"


def escape(text: str) -> str:
    """The text without any ``<|``, so it can hold no control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def chat_windows(turns: DataFrame, span_words: int = 384, history_words: int = 96, bucket: int = 64) -> DataFrame:
    """``conv_id, span, text, repeated, targets``: the windows of each conversation.

    ``repeated`` is the number of turns at the start that only give context.
    ``targets`` lists start and end of each text to learn, in code points.

    A turn belongs to the span in which it starts, so a window exceeds
    ``span_words`` plus context by its last turn at most; texts are never cut.
    The turn before anything else is kept in all windows if its role is
    ``system``. Null roles and texts count as empty, null turns come first, and
    equal turn numbers are ordered by role and text. Other columns are ignored.

    Sums are taken in buckets of turn numbers, so one long conversation is spread over many tasks.
    """
    plain = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    plain = plain.withColumn("size", (F.regexp_count("text", F.lit(WORD)) + 1).cast("long"))
    part = F.coalesce(F.floor(F.col("turn") / bucket), F.lit(-(1 << 62)))
    placed = running_sum(plain, ["conv_id"], ["turn", "role", "text"], F.col("size"), "end", part)
    placed = placed.withColumn("span", F.expr(f"(end - size) div {span_words}")).withColumn(
        "system", (F.col("end") == F.col("size")) & (F.col("role") == "system"))

    later = F.expr(f"IF(system OR greatest(span + 1, end div {span_words}) > (end + {history_words} - 1) div {span_words}, "
                   f"array(), sequence(greatest(span + 1, end div {span_words}), (end + {history_words} - 1) div {span_words}))")
    kept = ["conv_id", "end", "role", "text"]
    history = placed.select(*kept, F.explode(later).alias("span"), F.lit(1).alias("kind"))
    spans = placed.select(F.col("conv_id").alias("c"), "span").distinct()
    system = placed.where("system").select(*kept, F.col("span").alias("own")).join(
        spans, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("span") != F.col("own"))).select(*kept, "span", F.lit(0).alias("kind"))
    new = placed.select(*kept, "span", F.lit(2).alias("kind"))
    windows = new.unionByName(history).unionByName(system).groupBy("conv_id", "span").agg(
        F.sort_array(F.collect_list(F.struct("kind", "end", "role", "text"))).alias("turns"))

    def build(batches):
        for batch in batches:
            out = []
            for conv_id, span, turns in zip(batch.conv_id, batch.span, batch.turns):
                if turns[-1]["kind"] < 2:  # history of a span in which no turn starts
                    continue
                text, size, targets = [], 0, []
                for t in turns:
                    head = START + escape(t["role"]).replace("\n", BREAK) + "\n"
                    body = escape(t["text"])
                    if t["kind"] == 2 and t["role"] == "assistant":
                        targets.append([size + len(head), size + len(head) + len(body)])
                    text += [head, body, END]
                    size += len(head) + len(body) + len(END)
                out.append((conv_id, span, "".join(text), sum(t["kind"] < 2 for t in turns), targets))
            frame = pd.DataFrame(out, columns=["conv_id", "span", "text", "repeated", "targets"])
            yield frame.astype({"conv_id": batch.conv_id.dtype})

    kind = turns.schema["conv_id"].dataType.simpleString()
    return windows.mapInPandas(build, f"conv_id {kind}, span long, text string, repeated int, targets array<array<int>>")


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a window."""
    parts = [p.removesuffix(END).partition("\n") for p in text.split(START)[1:]]
    return [(unescape(role.replace(BREAK, "\n")), unescape(body)) for role, _, body in parts]


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows hold, read back: one row per conversation.

    ``n_turns`` and ``turns_sha256`` cover all turns once, as role, newline,
    text, newline; ``loss_chars`` and ``loss_sha256`` all targets joined without
    anything between; ``formatted_chars`` the windows' length. Windows stream by in order, so a
    conversation of any length needs the memory of one window.
    """
    def run(batches):
        key, state = None, None
        finish = lambda: pd.DataFrame([(key[1], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])],
                                      columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
        for batch in batches:
            for conv_id, text, repeated, targets in zip(batch.conv_id, batch.text, batch.repeated, batch.targets):
                now = (pd.isna(conv_id), None if pd.isna(conv_id) else conv_id)
                if now != key:
                    if key:
                        yield finish()
                    key, state = now, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, body in read_turns(text)[repeated:]:
                    state[0] += 1
                    state[1].update(f"{role}\n{body}\n".encode())
                for start, end in targets:
                    learned = unescape(text[start:end])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(text)
        if key:
            yield finish()

    kind = windows.schema["conv_id"].dataType.simpleString()
    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "span").mapInPandas(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
