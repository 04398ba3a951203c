"""Conversations as training windows of a token budget.

A window is a run of whole turns. It opens with the conversation's system turn and a few
turns of history from the window before; both are repeated and carry no loss. Each
assistant turn is a target in exactly one window. Turns are marked by control strings,
which are escaped inside texts so that a window can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflat.llm.bpe import vocabulary

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
#: Tokens that a turn's marks and role take.
MARKS = 5


def escape(text: str) -> str:
    """A text without ``<|``: one more backslash in between."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def one_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def window(turns: list[tuple[str, str]], repeated: int) -> tuple[str, list[dict[str, int]]]:
    """The formatted turns, and where the loss applies: the texts of assistant turns that are not repeated."""
    parts, loss, at = [], [], 0
    for i, (role, text) in enumerate(turns):
        head, body = f"{START}{one_line(role)}\n", escape(text)
        if role == "assistant" and i >= repeated:
            loss.append({"begin": at + len(head), "end": at + len(head) + len(body)})
        parts.append(f"{head}{body}{END}\n")
        at += len(parts[-1])
    return "".join(parts), loss


def format_windows(conversations: DataFrame, vocabulary_file: str, budget: int = 1024, history: int = 2) -> DataFrame:
    """Windows of each conversation: ``conv_id, window, repeated, text, loss``.

    Needs ``conv_id, turn, role, text``. ``repeated`` counts the turns at the window's
    beginning that an earlier window has too; ``loss`` lists spans of ``text`` in code
    points. History takes at most a quarter of the budget. A turn longer than the room
    left makes a longer window, never a cut one. Null roles and texts count as empty;
    turns with the same number are ordered by role and text, and repeated rows are turns
    of their own. Rows without ``conv_id`` form one conversation. A task streams through
    its conversations and holds one window at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary(vocabulary_file)
        state: dict = {"id": object()}
        out: list[tuple] = []

        def close() -> None:
            if not (new := state.get("new")):
                return
            system, past = state["system"], state["past"]
            text, loss = window([*system, *past, *new], len(system) + len(past))
            out.append((state["id"], state["window"], len(system) + len(past), text, loss))
            if not state["window"] and new[0][0] == "system":
                state["system"], new = [new[0]], new[1:]
                state["fixed"] = state["sizes"].pop(0)
            # Prefix sums from the window's end tell how many turns the next one can repeat.
            sizes = np.cumsum(state["sizes"][::-1][:history])
            keep = int(np.searchsorted(sizes, budget // 4, side="right"))
            state.update(past=new[len(new) - keep :], used=state["fixed"] + int(sizes[keep - 1] if keep else 0), new=[], sizes=[], window=state["window"] + 1)

        for batch in batches:
            rows = [(i, r or "", t or "") for i, r, t in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True)]
            lengths = np.diff(tokens.encode([t for _, _, t in rows])[1]) + MARKS
            for (conversation, role, text), size in zip(rows, lengths.tolist(), strict=True):
                if conversation != state["id"]:
                    close()
                    state = {"id": conversation, "window": 0, "system": [], "past": [], "new": [], "sizes": [], "fixed": 0, "used": 0}
                elif state["new"] and state["used"] + size > budget:
                    close()
                state["new"].append((role, text))
                state["sizes"].append(size)
                state["used"] += size
            if out:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in out], schema)
                out.clear()
        close()
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in out], schema)

    span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("repeated", pa.int64()), ("text", pa.string()), ("loss", span)])
    ordered = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, "conv_id long, window long, repeated long, text string, loss array<struct<begin: long, end: long>>")


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read windows back and describe each conversation, to compare it with its source.

    ``n_turns``; ``turns_sha256``, of role, line break, text, line break for each turn;
    ``loss_chars`` and ``loss_sha256``, of all text under the loss mask, unescaped;
    ``formatted_chars``; ``n_windows``. Repeated turns count once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = object(), None

        def row() -> dict:
            return {"conv_id": now, **state, "turns_sha256": state["turns_sha256"].hexdigest(), "loss_sha256": state["loss_sha256"].hexdigest()}

        for batch in batches:
            out = []
            for w in batch.to_pylist():
                if w["conv_id"] != now:
                    if state:
                        out.append(row())
                    now, state = w["conv_id"], {"n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0, "loss_sha256": hashlib.sha256(), "formatted_chars": 0, "n_windows": 0}
                for role, text in TURN.findall(w["text"])[w["repeated"] :]:
                    state["n_turns"] += 1
                    state["turns_sha256"].update(f"{role_of(role)}\n{unescape(text)}\n".encode())
                for span in w["loss"]:
                    text = unescape(w["text"][span["begin"] : span["end"]])
                    state["loss_chars"] += len(text)
                    state["loss_sha256"].update(text.encode())
                state["formatted_chars"] += len(w["text"])
                state["n_windows"] += 1
            yield pa.RecordBatch.from_pylist(out, schema)
        yield pa.RecordBatch.from_pylist([row()] if state else [], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_windows", pa.int64())])
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long")
