"""Online packing of tokenised documents into fixed windows, by sum of squares.

Each task keeps a level array: how many open windows are filled to each level.
A document's full windows are cut off first; the rest goes to the level where
the sum of squared counts stays smallest, which keeps partly filled windows few
and varied.  What is still open when a task ends is laid end to end.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendlake.llm.storage import values

WINDOW = 1024
END_ID = 0

#: How byte-level vocabularies split text before merging.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_CACHED_PARTS = 250_000
_BATCH_TOKENS = 1_000_000


class PartEncoder:
    """Token ids of texts under a byte-level BPE, looked up by space-separated part.

    Such a tokenizer never joins a space that follows a word to what is before it,
    so a text's ids are those of its parts.  Unknown parts are tokenised together
    and split where a token starts with a space.  Texts with loose white space or
    special tokens take the plain way.
    """

    def __init__(self, definition: str):
        """``definition`` is the content of a tokenizer's JSON file."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core a task
        self.tokenizer, model = Tokenizer.from_str(definition), json.loads(definition)
        self.special = [token["content"] for token in model["added_tokens"]]
        byte_of = {char: byte for byte, char in enumerate(_byte_characters())}
        ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in model["model"]["vocab"].items() if token not in self.special}
        merged = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in model["model"]["merges"]]
        order = list(map(model["model"]["vocab"].__getitem__, merged))
        if order != sorted(order):
            raise ValueError("the ids of merged tokens are not in the order of their merges")
        self.core = tiktoken.Encoding("byte level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.spaced = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.spaced[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, parts: list[str]) -> bool:
        """Tokenise new parts; False if one of them can't stand alone."""
        if any(not part or part[0].isspace() for part in parts):
            return False
        ids = np.array(self.core.encode_ordinary(" " + " ".join(parts)), dtype="<u4")
        cuts = (np.flatnonzero(self.spaced[ids]) * 4).tolist()
        raw = ids.tobytes()
        self.known.update(zip(parts, map(raw.__getitem__, map(slice, cuts, [*cuts[1:], len(raw)]))))
        return True

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        first, *rest = text.split(" ")
        known = self.known
        if len(known) > _CACHED_PARTS:
            known.clear()
        new = [part for part in dict.fromkeys(rest) if part not in known]
        if any(token in text for token in self.special) or new and not self._learn(new):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return b"".join([np.array(self.core.encode_ordinary(first), dtype="<u4").tobytes(), *map(known.__getitem__, rest)])


def _byte_characters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(byte if byte in plain else next(others)) for byte in range(256)]


class Levels:
    """Open windows by fill level."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.count = np.zeros(window + 1, dtype=np.int64)
        self.open: dict[int, list[list]] = {}

    def place(self, size: int, piece: object) -> list | None:
        """Put a piece of ``size`` < window into a window; returns the window if that fills it."""
        window, count = self.window, self.count
        # Growth of the sum of squares if the piece lifts a window from each level; level 0 opens a new one.
        cost = 2 * (count[size:] - count[: window + 1 - size]) + 2
        cost[0] = 2 * count[size] + 1
        cost[-1] = 1 - 2 * count[window - size]
        cost[1:][count[1 : window + 1 - size] == 0] = np.iinfo(np.int64).max
        level = len(cost) - 1 - int(np.argmin(cost[::-1]))
        held = self.open[level].pop() if level else []
        held.append(piece)
        if level:
            count[level] -= 1
        if level + size == window:
            return held
        count[level + size] += 1
        self.open.setdefault(level + size, []).append(held)
        return None

    def left(self) -> Iterator[object]:
        """The pieces of all windows still open, fullest windows first."""
        for level in sorted(self.open, reverse=True):
            for held in self.open[level]:
                yield from held


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW) -> DataFrame:
    """Pack the tokens of all documents, each followed by id 0, into windows.

    Returns a row per piece of a document: doc_id, start (its place among the
    document's tokens), length, ids (little-endian unsigned 32-bit integers),
    doc_tokens, sequence_id and offset.  Every token lies in exactly one piece and
    the pieces of a sequence fill it from 0 without gaps; only the last sequence of
    a task may end before ``window``.  Null and empty texts are one id 0; repeated
    rows are packed each; other columns are ignored.  The tokenizer's file is read
    here and travels with the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, levels = PartEncoder(definition), Levels(window)
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        held = 0

        def close(pieces: list[tuple]) -> None:
            nonlocal sequence, held
            offset = 0
            for doc, start, ids, total in pieces:
                length = len(ids) // 4
                rows.append((doc, start, length, ids, total, sequence, offset))
                offset += length
            sequence += 1
            held += offset

        def flushed() -> pa.RecordBatch:
            nonlocal held
            columns = zip(*rows) if rows else [[]] * len(names)
            out = pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if name == "ids" else pa.int64()) for name, c in zip(names, columns)], names=names)
            rows.clear()
            held = 0
            return out

        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            for doc, text in zip(values(batch.column(0)), values(batch.column(1))):
                ids = encode(text or "") + end
                total = len(ids) // 4
                whole = total - total % window
                for start in range(0, whole, window):
                    close([(doc, start, ids[4 * start : 4 * (start + window)], total)])
                if whole < total and (full := levels.place(total - whole, (doc, whole, ids[4 * whole :], total))):
                    close(full)
                if held >= _BATCH_TOKENS:
                    yield flushed()
        pieces: list[tuple] = []
        room = window
        for doc, start, ids, total in levels.left():
            while ids:
                part, ids = ids[: 4 * room], ids[4 * room :]
                pieces.append((doc, start, part, total))
                start += len(part) // 4
                room -= len(part) // 4
                if not room:
                    close(pieces)
                    pieces, room = [], window
        if pieces:
            close(pieces)
        yield flushed()

    kinds = ", ".join(f"{name} {'binary' if name == 'ids' else 'bigint'}" for name in names)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, kinds)
