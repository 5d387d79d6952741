"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds every run of words of the benchmark items.  A document's
words stream through it, which gives, at each word, the longest run ending there
that occurs in some item.  Where that run reaches the window length (or covers a
whole shorter item) the document repeats benchmark text.

Items are dealt into blocks of a bounded number of words.  Spark tasks build one
automaton for each, so neither the driver nor a worker ever holds a larger
benchmark whole.
"""

from __future__ import annotations

import hashlib
import json
import pickle
import re
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.llm.storage import stored

WINDOW = 10
BLOCK_WORDS = 100_000

_ROWS = 512  # documents read out of a batch at once

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Normalised words: runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()


class ItemAutomaton:
    """Suffix automaton over the words of several items."""

    def __init__(self, items: Iterable[tuple[object, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        ends: list[tuple[int, object]] = []  # the state after each item word, and the item
        short: dict[int, dict[int, set]] = {}
        for item, words in items:
            state = 0
            for word in words:
                state = self._add(state, word)
                ends.append((state, item))
            if 0 < len(words) < window:
                short.setdefault(state, {}).setdefault(len(words), set()).add(item)
        self._index(ends, short)

    def _new(self, longest: int, link: int, step: dict[bytes, int]) -> int:
        self.step.append(step)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.step) - 1

    def _add(self, last: int, word: bytes) -> int:
        """Extend the item that ends in state ``last`` by a word; returns its new state."""
        step, link, longest = self.step, self.link, self.longest
        known = step[last].get(word)
        if known is not None and longest[known] == longest[last] + 1:
            return known
        new = None if known is not None else self._new(longest[last] + 1, 0, {})
        state = last
        while new is not None and state >= 0 and word not in step[state]:
            step[state][word] = new
            state = link[state]
        if state < 0:
            return new
        target = step[state][word]
        if longest[target] != longest[state] + 1:
            copy = self._new(longest[state] + 1, link[target], dict(step[target]))
            link[target] = copy
            while state >= 0 and step[state].get(word) == target:
                step[state][word] = copy
                state = link[state]
            target = copy
        if new is None:
            return target
        link[new] = target
        return new

    def _index(self, ends: list[tuple[int, object]], short: dict[int, dict[int, set]]) -> None:
        """For each state: its suffix of exactly one window, that window's items, and the next whole short item."""
        link, longest, window = self.link, self.longest, self.window
        self.windowed, self.items = [0] * len(link), {}
        self.whole, self.short = [0] * len(link), {}
        for state in sorted(range(1, len(link)), key=longest.__getitem__):
            above = link[state]
            if longest[state] >= window:
                self.windowed[state] = self.windowed[above] or state
            self.whole[state] = state if state in short else self.whole[above]
        for state, item in ends:
            if self.windowed[state]:
                self.items.setdefault(self.windowed[state], set()).add(item)
        # An end's suffix link leads to other states whose runs end there as well; they share the window state.
        for state, by_length in short.items():
            # Items equal to a suffix of this state, by length.
            self.short[state] = sorted(by_length.items())
        self.least = min([window, *(n for by_length in short.values() for n in by_length)])

    def spans(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Runs of words [first, end) that repeat benchmark text, in order and apart; and the items repeated."""
        step, link, longest, least, window = self.step, self.link, self.longest, self.least, self.window
        root, state, length = step[0], 0, 0
        runs: list[tuple[int, int]] = []
        items: set = set()

        def hit(first: int, end: int) -> None:
            while runs and runs[-1][1] >= first:
                first = min(first, runs.pop()[0])
            runs.append((first, end))

        for end, word in enumerate(words, 1):
            if not state:
                state = root.get(word, 0)
                length = 1 if state else 0
            else:
                to = step[state].get(word)
                while to is None and state:
                    state = link[state]
                    length = longest[state]
                    to = step[state].get(word)
                state, length = (to, length + 1) if to is not None else (0, 0)
            if length < least:
                continue
            if length >= window:
                hit(end - window, end)
                items |= self.items[self.windowed[state]]
            near = self.whole[state]
            while near:
                for count, same in self.short[near]:
                    if count <= length:
                        hit(end - count, end)
                        items |= same
                near = self.whole[link[near]]
        return runs, items


def item_automata(items: DataFrame, window: int, block_words: int) -> DataFrame:
    """The automata of all items, one a row: ``automaton``, pickled.  Each holds about ``block_words`` words.

    Repeated items count once, so that none fills a block.
    """
    items = items.select("item_id", "text").where("text is not null").distinct()
    size = F.size(F.regexp_extract_all("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0)))
    words = items.agg(F.sum(size)).first()[0] or 0
    blocks = -(-words // block_words)

    def build(block: pd.DataFrame) -> pd.DataFrame:
        known = ((None if pd.isna(item) else item, words_of(text)) for item, text in zip(block["item"], block["text"]))
        return pd.DataFrame({"automaton": [pickle.dumps(ItemAutomaton(known, window))]})

    dealt = items.select(F.col("item_id").cast("string").alias("item"), "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks))).alias("block"))
    return stored(dealt.groupBy("block").applyInPandas(build, "automaton binary"), "benchmark-automata")


def _union(runs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Word runs [first, end) in order, with those that overlap or touch joined."""
    joined: list[tuple[int, int]] = []
    for first, end in sorted(runs):
        if joined and first <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(joined[-1][1], end))
        else:
            joined.append((first, end))
    return joined


#: What a scan has found in one text: runs of words, and the items they come from as text.
Found = tuple[list[tuple[int, int]], set[str]]


def scan_documents(
    docs: DataFrame,
    items: DataFrame,
    finish: Callable[[pa.RecordBatch, list[str | None], list[Found]], pa.RecordBatch],
    schema: T.StructType,
    window: int = WINDOW,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Stream ``docs`` past all ``items``; ``finish`` turns rows, their texts and what was found into the result.

    The last block of items is searched for while the result is made.  For each block
    before it, the texts are read once and only what was found is stored, by the
    text's hash, to be joined to the documents at the end.
    """
    context = docs.sparkSession.sparkContext
    width, place = len(docs.columns), docs.columns.index("text")
    name = "_".join(["found", *docs.columns])

    def search(automaton: Broadcast, text: str | None) -> Found:
        runs, ids = automaton.value.spans(words_of(text))
        return runs, {str(item) for item in ids if item is not None}

    def finder(automaton: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, _ROWS):
                    keys, texts = (column.to_pylist() for column in batch.slice(at, _ROWS).columns)
                    hits = [(key, json.dumps((found[0], sorted(found[1])))) for key, text in zip(keys, texts) if (found := search(automaton, text))[0]]
                    yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in (zip(*hits) if hits else ([], []))], names=["key", "found"])

        return find

    def finisher(automaton: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, _ROWS):
                    part = batch.slice(at, _ROWS)
                    texts = part.column(place).to_pylist()
                    found = [search(automaton, text) for text in texts]
                    if part.num_columns > width:
                        for k, before in enumerate(part.column(width).to_pylist()):
                            for runs, ids in map(json.loads, before or ()):
                                found[k] = _union([*found[k][0], *map(tuple, runs)]), found[k][1].union(ids)
                        part = part.select(range(width))
                    yield finish(part, texts, found)

        return last

    automaton, earlier = context.broadcast(ItemAutomaton([], window)), None
    for number, row in enumerate(item_automata(items, window, block_words).toLocalIterator()):
        if number:
            hits = stored(docs.select(F.md5("text"), "text").mapInArrow(finder(automaton), "key string, found string"), "benchmark-hits")
            earlier = hits if earlier is None else earlier.unionByName(hits)
        automaton = context.broadcast(pickle.loads(row.automaton))
    if earlier is not None:
        known = earlier.groupBy("key").agg(F.collect_set("found").alias(name))
        docs = docs.join(known, F.md5(docs["text"]) == known["key"], "left").drop(known["key"])
    return docs.mapInArrow(finisher(automaton), schema)


def contamination_report(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside repeated runs), n_items, items_sha256, contaminated.

    Text is compared as ``words_of`` normalises it.  An item shorter than ``window``
    counts only where it occurs whole.  ``items_sha256`` is the hash of the repeated
    items' ids, sorted as text and comma-joined; null ids are not listed.  Null texts
    and items have no words.  Rows are neither lost nor merged.
    """
    kinds = "n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    docs = docs.select("doc_id", "text")
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(kinds).fields])

    def report(rows: pa.RecordBatch, texts: list[str | None], found: list[Found]) -> pa.RecordBatch:
        hits = [sum(end - first for first, end in _union(runs)) for runs, _ in found]
        digests = [hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest() for _, ids in found]
        columns = [[len(words_of(text)) for text in texts], hits, [len(ids) for _, ids in found], digests, [hit > 0 for hit in hits]]
        return pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, columns)], names=schema.names)

    return scan_documents(docs, items, report, schema, window, block_words)


def without_runs(text: str, runs: Iterable[tuple[int, int]]) -> tuple[str, float]:
    """``text`` without the given word runs, and the share of its words they covered."""
    raw = text.encode("utf-8", "surrogatepass")
    words = [m.span() for m in _WORD.finditer(raw)]
    kept, at, covered = [], 0, 0
    for first, end in _union(runs):
        kept.append(raw[at : words[first][0]])
        at, covered = words[end - 1][1], covered + end - first
    return (b"".join(kept) + raw[at:]).decode("utf-8", "surrogatepass"), covered / max(1, len(words))


def decontaminate(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = 0.5, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` without benchmark text: repeated runs are cut out of the texts.

    A document of which runs cover more than ``max_coverage`` of the words is
    dropped whole.  All other rows, columns and texts stay as they are.
    """
    place = docs.columns.index("text")

    def clean(rows: pa.RecordBatch, texts: list[str | None], found: list[Found]) -> pa.RecordBatch:
        if not any(runs for runs, _ in found):
            return rows
        cut = [without_runs(text, runs) if runs else (text, 0.0) for text, (runs, _) in zip(texts, found)]
        columns = list(rows.columns)
        columns[place] = pa.array([text for text, _ in cut], rows.schema.field(place).type)
        return pa.RecordBatch.from_arrays(columns, schema=rows.schema).filter(pa.array([share <= max_coverage for _, share in cut]))

    return scan_documents(docs, items, clean, docs.schema, window, block_words)
