"""Chat transcripts as training text that parses back to the very same turns.

The template is a small deterministic grammar: an opening mark, the text, the
closing mark that belongs to it.  Each rendered turn is parsed again at once and
compared with its source.  Only if they differ is the text escaped, first the
characters that clash, then all that could; the parser undoes either way.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks around a turn's text by role; other roles are named in their opening mark.
MARKS = {"system": ("<<SYS>>\n", "\n<</SYS>>\n"), "user": ("[INST] ", " [/INST]"), "assistant": ("<s> ", " </s>\n")}
OTHER = ("[ROLE ", "]\n", "\n[/ROLE]\n")
LEARNED_ROLE = "assistant"

_CONTROL = re.compile(r"</?s>|\[/?INST\]|<</?SYS>>|\[/?ROLE\b|<\|")
_NAMES = {"&": "&amp;", "<": "&lt;", "[": "&lsqb;", "]": "&rsqb;"}
_CHARACTERS = {name: char for char, name in _NAMES.items()}
_ESCAPED = re.compile("|".join(_CHARACTERS))


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: _CHARACTERS[m[0]], text)


def _escape_clashes(text: str) -> str:
    """Escape the first character of control strings and of what looks escaped already."""
    text = _ESCAPED.sub(lambda m: "&amp;" + m[0][1:], text)
    return _CONTROL.sub(lambda m: _NAMES[m[0][0]] + m[0][1:], text)


def _escape_all(text: str) -> str:
    return re.sub(r"[&<\[\]]", lambda m: _NAMES[m[0]], text)


def parse(rendered: str) -> Iterator[tuple[str, str, int, int]]:
    """The turns of rendered text: role, text, and where the text starts and ends in it.

    Raises ValueError where the grammar does not hold.
    """
    at = 0
    while at < len(rendered):
        for role, (opening, closing) in MARKS.items():
            if rendered.startswith(opening, at):
                first = at + len(opening)
                break
        else:
            opening, named, closing = OTHER
            name_end = rendered.find(named, at)
            if not rendered.startswith(opening, at) or name_end < 0:
                raise ValueError(f"no turn starts at character {at}")
            role, first = unescape(rendered[at + len(opening) : name_end]), name_end + len(named)
        last = rendered.find(closing, first)
        if last < 0:
            raise ValueError(f"the turn at character {at} has no end")
        text = rendered[first:last]
        if _CONTROL.search(text):
            raise ValueError(f"a control string stands inside the turn at character {at}")
        yield role, unescape(text), first, last
        at = last + len(closing)


def render_turn(role: str, text: str) -> str:
    """One turn in the template, escaped just as far as parsing it back needs."""
    for escape in (str, _escape_clashes, _escape_all):
        opening, closing = MARKS.get(role) or (OTHER[0] + _escape_all(role) + OTHER[1], OTHER[2])
        rendered = opening + escape(text) + closing
        try:
            if [(r, t) for r, t, _, _ in parse(rendered)] == [(role, text)]:
                return rendered
        except ValueError:
            pass
    raise ValueError("a turn does not survive the template")


def format_chats(turns: DataFrame) -> DataFrame:
    """Render all conversations; a conversation's text is its rows' ``formatted`` joined by ``position``.

    Returns conv_id, position (from 0), formatted, and loss_start and loss_length,
    the part of ``formatted`` a model learns from (the assistant's text; length 0
    for other roles).  Turns are ordered by turn, then role and text; repeated rows
    are turns of their own.  Null roles and texts are empty ones, null turns come
    first, and rows without conv_id form one conversation.  Turns are rendered and
    checked where they are read; only numbering them takes a conversation's turns
    together, and there they stream by, so a conversation of any length fits in memory.
    """

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rendered = [render_turn(role, text) for role, text in zip(batch["role"], batch["text"])]
            spans = [next(parse(text))[2:] for text in rendered]
            learned = batch["role"] == LEARNED_ROLE
            yield batch[["conv_id", "turn", "role"]].assign(
                formatted=rendered,
                loss_start=[first for first, _ in spans],
                loss_length=[last - first if learns else 0 for (first, last), learns in zip(spans, learned)],
                text_length=[last - first for first, last in spans],
            )

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, position = object(), 0
        for batch in batches:
            positions = []
            for conversation in batch["conv_id"].astype("Int64").astype(object).where(batch["conv_id"].notna(), None):
                position = position + 1 if conversation == current else 0
                current = conversation
                positions.append(position)
            yield batch.assign(position=positions)

    filled = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), filled("role"), filled("text"))
    kind = "conv_id long, turn long, role string, formatted string, loss_start int, loss_length int, text_length int"
    rendered = turns.mapInPandas(render, kind)
    # The source text, read back from the rendered one, settles the order of turns with one number and role.
    text = F.substring("formatted", F.col("loss_start") + 1, F.col("text_length"))
    for char, name in reversed(_NAMES.items()):
        text = F.replace(text, F.lit(name), F.lit(char))
    ordered = rendered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", text)
    kept = ordered.select("conv_id", "formatted", "loss_start", "loss_length")
    return kept.mapInPandas(number, "conv_id long, position long, formatted string, loss_start int, loss_length int")


def chat_digest(formatted: DataFrame) -> DataFrame:
    """Per conversation, what parsing its formatted text gives back.

    Takes ``format_chats`` output as it comes, in order.  Returns conv_id, n_turns,
    turns_sha256 (over role, newline, text, newline of each turn), loss_chars,
    loss_sha256 (both over the unescaped text under the loss mask) and
    formatted_chars.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, turns, loss, counts = None, None, None, [0, 0, 0]
        done: list[tuple] = []

        def close() -> None:
            if turns is not None:
                done.append((current, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]))

        def flushed() -> pd.DataFrame:
            out = pd.DataFrame(done, columns=columns).astype({"conv_id": "Int64"})
            done.clear()
            return out

        for batch in batches:
            for conversation, position, text, first, length in zip(
                batch["conv_id"].astype("Int64"), batch["position"], batch["formatted"], batch["loss_start"], batch["loss_length"]
            ):
                if position == 0:
                    close()
                    current = None if conversation is pd.NA else conversation
                    turns, loss, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                for role, source, _, _ in parse(text):
                    turns.update(f"{role}\n{source}\n".encode("utf-8", "surrogatepass"))
                    counts[0] += 1
                masked = unescape(text[first : first + length])
                loss.update(masked.encode("utf-8", "surrogatepass"))
                counts[1] += len(masked)
                counts[2] += len(text)
            yield flushed()
        close()
        yield flushed()

    kind = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return formatted.mapInPandas(read, kind)
