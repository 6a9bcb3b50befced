"""Chats formatted into training windows of limited length.

Running sums of turn tokens choose spans of whole turns.  Each window after a
chat's first repeats its system turn and, as context, the last few turns.
Only assistant texts that are new in a window are training targets, so every
one is a target exactly once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame

from portage.llm.packing import VOCABULARY, token_ids, vocabulary

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Where a control string of this or other common templates begins inside a text.
CONTROL = re.compile(r"<(?=\||/?s>)|\[(?=/?INST\])")
FORMATTED = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.S)
WINDOWS = ("conv_id long, window int, text string, new_from int, tokens int, "
           "target_starts array<int>, target_ends array<int>")
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def escaped(text: str) -> str:
    """``text`` without control strings: a backslash breaks each, and backslashes are doubled."""
    return CONTROL.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\"))


def unescaped(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


@dataclass
class Turn:
    head: str
    text: str
    target: bool
    tokens: int


@dataclass
class Chat:
    """What one chat needs while its turns stream by: never more than one window."""

    conv_id: int | None
    budget: int
    history: int
    system: Turn | None = None
    old: list[Turn] = field(default_factory=list)
    new: list[Turn] = field(default_factory=list)
    window: int = 0
    tokens: int = 0

    def add(self, turn: Turn, is_system: bool) -> Iterator[tuple]:
        while self.tokens + turn.tokens > self.budget and (self.new or self.old):
            if self.new:
                yield self.finished()
                self.next_window()
            else:
                self.tokens -= self.old.pop(0).tokens
        if is_system and self.system is None and not self.window and not self.new:
            self.system = turn
        self.new.append(turn)
        self.tokens += turn.tokens

    def finished(self) -> tuple:
        starts, ends = [], []
        again = [self.system] * (self.system is not None and self.window > 0) + self.old
        parts = ["".join(t.head + t.text + END for t in again)]
        at = new_from = len(parts[0])
        for turn in self.new:
            if turn.target:
                starts.append(at + len(turn.head))
                ends.append(starts[-1] + len(turn.text))
            parts.append(turn.head + turn.text + END)
            at += len(parts[-1])
        return self.conv_id, self.window, "".join(parts), new_from, self.tokens, starts, ends

    def next_window(self) -> None:
        recent, room = [], self.history
        for turn in reversed(self.old + self.new):
            if turn is self.system or turn.tokens > room:
                break
            recent.insert(0, turn)
            room -= turn.tokens
        self.old, self.new, self.window = recent, [], self.window + 1
        self.tokens = sum(t.tokens for t in recent) + (self.system.tokens if self.system else 0)


def by_chat(turns: DataFrame, *order: str) -> DataFrame:
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def windows(turns: DataFrame, tokenizer_dir: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """Training windows of every chat in ``turns`` (conv_id, turn, role, text).

    ``new_from`` is where turns begin that no earlier window holds, and
    target_starts and target_ends are the places of the texts to learn, all in
    characters.  Turns are never cut: one longer than ``budget`` gets a window
    with the system turn only.  Null texts and roles count as empty, rows that
    repeat a turn all stay, and rows without conv_id form one chat.  Chats are
    read as a stream, so a very long one needs no more memory than a short one.
    """
    path = os.path.join(tokenizer_dir, VOCABULARY)

    def form(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, chat = vocabulary(path), None
        for rows in batches:
            out = []
            for conv_id, role, text in zip(rows["conv_id"], rows["role"], rows["text"]):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if chat is None or chat.conv_id != conv_id:
                    if chat:
                        out.append(chat.finished())
                    chat = Chat(conv_id, budget, history)
                turn = Turn(TURN + escaped(role or "") + TEXT, escaped(text or ""), role == "assistant", 0)
                turn.tokens = len(token_ids(encoding, turn.head + turn.text + END, special=False))
                out += chat.add(turn, role == "system")
            yield window_rows(out)
        if chat:
            yield window_rows([chat.finished()])

    rows = turns.selectExpr("cast(conv_id as long) conv_id", "turn", "role", "text")
    return by_chat(rows, "turn", "role", "text").select("conv_id", "role", "text").mapInPandas(form, WINDOWS)


def window_rows(rows: list[tuple]) -> pd.DataFrame:
    names = [part.split()[0] for part in WINDOWS.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})


def read_back(formatted: DataFrame) -> DataFrame:
    """For each chat, from its windows alone: its turns, and all text under the loss mask."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None

        def row() -> pd.DataFrame:
            conv_id, n, turns, chars, loss, size = state
            return pd.DataFrame([(conv_id, n, turns.hexdigest(), chars, loss.hexdigest(), size)],
                                columns=[part.split()[0] for part in DIGESTS.split(", ")]).astype({"conv_id": "Int64"})

        for rows in batches:
            out = []
            for w in rows.itertuples(index=False):
                conv_id = None if pd.isna(w.conv_id) else int(w.conv_id)
                if state is None or state[0] != conv_id:
                    if state:
                        out.append(row())
                    state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in FORMATTED.findall(w.text, w.new_from):
                    state[1] += 1
                    state[2].update(f"{unescaped(role)}\n{unescaped(text)}\n".encode("utf-8", "surrogatepass"))
                for start, end in zip(w.target_starts, w.target_ends):
                    learned = unescaped(w.text[start:end])
                    state[3] += len(learned)
                    state[4].update(learned.encode("utf-8", "surrogatepass"))
                state[5] += len(w.text)
            if out:
                yield pd.concat(out)
        if state:
            yield row()

    return by_chat(formatted, "window").mapInPandas(digest, DIGESTS)


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Formats all chats and reads their turns and training targets back."""
    return read_back(windows(turns, os.environ["TOKENIZER_DIR"]))
