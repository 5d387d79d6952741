"""Stretches of text that repeat themselves over and over, found in a compressed form of the texts.

Many documents are compressed together by Re-Pair: the most frequent pairs of
neighbouring symbols become new symbols, until no pair occurs twice.  What is
left of each document is then paired up into one symbol.  A stretch of text that
repeats with some period crosses the middle of exactly one symbol that holds it
whole.  So each symbol is searched once, around its middle, however often it
occurs; what is found is carried over to every place where the symbol stands, and
kept where no neighbouring word continues it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.storage import values

#: A run is at least so many words, and so many times its period, long.
MIN_WORDS, MIN_PERIODS = 24, 3

#: Words that are compressed together.  More share more symbols, but need more memory.
_CHUNK = 1 << 16
_BLOCK = 1 << 21
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Grammar:
    """Symbols that stand for pairs of symbols, down to words.

    Symbols below ``words`` are words.  Symbol ``words + k`` stands for
    ``left[k]`` and ``right[k]``; ``start``, ``middle`` and ``end`` delimit one of its
    places in the text.  ``roots`` are the documents' symbols, in order.
    """

    def __init__(self, text: np.ndarray, ends: np.ndarray):
        """``text`` holds the word ids of all documents, ``ends`` where each (non-empty) document ends."""
        self.words = int(text.max()) + 1
        self.symbols, self.last = text, np.zeros(len(text), dtype=bool)
        self.last[ends - 1] = True
        self.open = ~self.last
        self.at = np.arange(len(text) + 1)
        self.made: list[tuple[np.ndarray, ...]] = []
        self.levels = [self.words]
        while len(chosen := self._frequent_pairs()):
            self._replace(chosen, shared=True)
        while not self.last.all():
            first = np.concatenate(([0], np.flatnonzero(self.last[:-1]) + 1))
            nth = np.arange(len(self.symbols)) - np.repeat(first, np.diff(np.append(first, len(self.symbols))))
            self._replace(np.flatnonzero((nth % 2 == 0) & ~self.last), shared=False)
        self.roots = self.symbols
        empty = np.zeros(0, dtype=np.int64)
        self.left, self.right, self.start, self.middle, self.end = (np.concatenate(part) for part in zip(*self.made)) if self.made else [empty] * 5

    def _frequent_pairs(self) -> np.ndarray:
        """Where to replace a pair: it occurs twice at least, and more often than the pairs that overlap it."""
        places = np.flatnonzero(self.open)
        pairs = self.symbols[places] * (1 << 31) + self.symbols[places + 1]
        slots = ((pairs.astype(np.uint64) * _MIX) >> np.uint64(46)).astype(np.int64)
        maybe = np.bincount(slots, minlength=1 << 18)[slots] > 1
        self.open[places[~maybe]] = False  # a pair that occurs once never gains a second place
        places = places[maybe]
        kinds, kind, times = np.unique(pairs[maybe], return_inverse=True, return_counts=True)
        self.open[places] = (times > 1)[kind]
        rank = np.zeros(len(self.symbols) + 2, dtype=np.int64)
        rank[places + 1] = np.where(times > 1, times * len(kinds) + np.arange(len(kinds)), 0)[kind]
        best = np.flatnonzero((rank[1:-1] > 0) & (rank[1:-1] >= rank[:-2]) & (rank[1:-1] >= rank[2:]))
        # Neighbouring places of one rank are one symbol repeated: every other place is taken.
        opens = np.diff(best, prepend=-2) > 1
        return best[(best - best[opens][np.cumsum(opens) - 1]) % 2 == 0]

    def _replace(self, places: np.ndarray, shared: bool) -> None:
        a, b = self.symbols[places], self.symbols[places + 1]
        if shared:
            _, one, kind = np.unique(a * (1 << 31) + b, return_index=True, return_inverse=True)
        else:
            one = kind = np.arange(len(places))
        first = places[one]
        self.made.append((a[one], b[one], self.at[first], self.at[first + 1], self.at[first + 2]))
        self.symbols = self.symbols.copy()
        self.symbols[places] = kind + self.levels[-1]
        self.levels.append(self.levels[-1] + len(one))
        self.last[places] |= self.last[places + 1]
        self.open[places] = ~self.last[places]
        before = places[places > 0] - 1
        self.open[before] = ~self.last[before]
        stays = np.ones(len(self.at), dtype=bool)
        stays[places + 1] = False
        self.at, stays = self.at[stays], stays[:-1]
        self.symbols, self.last, self.open = self.symbols[stays], self.last[stays], self.open[stays]


def _hashes(text: np.ndarray) -> list[np.ndarray]:
    """Hashes of the 1, 2, 4, 8 ... words from each place on; a stretch beyond the end has none of its own."""
    found = [(text.astype(np.uint64) + np.uint64(1)) * _MIX]
    while (width := 1 << len(found)) <= len(text):
        mixed = found[-1].copy()
        mixed[: -width // 2] = mixed[: -width // 2] * _MIX + found[-1][width // 2 :]
        mixed ^= mixed >> np.uint64(31)
        found.append(mixed * _MIX)
    return found


def _reach(hashes: list[np.ndarray], a: np.ndarray, b: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``a`` and ``b`` on (or, with step -1, before them) are equal, up to ``room``."""
    equal = np.zeros(len(a), dtype=np.int64)
    for level in reversed(range(len(hashes))):
        width = 1 << level
        fits = np.flatnonzero(equal + width <= room)
        shift = equal[fits] if step > 0 else -equal[fits] - width
        same = hashes[level][a[fits] + shift] == hashes[level][b[fits] + shift]
        equal[fits[same]] += width
    return equal


def _crossing_runs(grammar: Grammar, hashes: list[np.ndarray], min_words: int) -> np.ndarray:
    """Runs across the middle of each symbol: columns of symbol, start, end and period.

    A run has half its length, and one and a half periods, on one side of the
    middle at least.  There the words next to the middle come again one period on.
    """
    size = grammar.end - grammar.start
    nodes = np.flatnonzero(size >= min_words)
    found = [np.zeros((4, 0), dtype=np.int64)]
    probe = min(2, len(hashes) - 1)
    for side in (1, -1):
        near = (grammar.end - grammar.middle if side > 0 else grammar.middle - grammar.start)[nodes]
        periods = np.minimum(near * 2 // 3, size[nodes] // MIN_PERIODS)
        periods[near < min_words // 2] = 0
        total = np.cumsum(periods)
        cuts = np.searchsorted(total, np.arange(_BLOCK, total[-1] + _BLOCK, _BLOCK), side="right") if len(total) else []
        for low, high in zip([0, *cuts], [*cuts, len(nodes)]):
            if low == high:
                continue
            node = np.repeat(nodes[low:high], periods[low:high])
            period = np.arange(len(node)) - np.repeat(total[low:high] - periods[low:high] - (total[low - 1] if low else 0), periods[low:high]) + 1
            word = grammar.middle[node] - (0 if side > 0 else 1 << probe)
            other = word + side * period
            hit = np.flatnonzero(hashes[probe][word] == hashes[probe][np.clip(other, 0, len(hashes[0]) - 1)])
            node, period = node[hit], period[hit]
            a = grammar.middle[node] - (0 if side > 0 else period)
            after = _reach(hashes, a, a + period, grammar.end[node] - a - period, 1)
            before = _reach(hashes, a, a + period, a - grammar.start[node], -1)
            length = before + period + after
            # A stretch that only touches the middle lies within one half, which finds it too.
            long = (length >= np.maximum(min_words, MIN_PERIODS * period)) & ((before if side > 0 else after) > 0)
            found.append(np.stack((node, a - before, a + period + after, period))[:, long])
    runs = np.concatenate(found, axis=1)
    # A multiple of the smallest period gives the same stretch.
    runs = runs[:, np.lexsort(runs[::-1])]
    new = np.ones(runs.shape[1], dtype=bool)
    new[1:] = (runs[:3, 1:] != runs[:3, :-1]).any(axis=0)
    return runs[:, new]


def periodic_runs(text: np.ndarray, ends: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs of the documents, in order: columns of start and end in ``text``, and smallest period.

    ``text`` holds the word ids of all documents one after the other, ``ends`` where
    each ends.  A run is as long as its period allows: no neighbouring word of the
    same document continues it.
    """
    if not len(text):
        return np.zeros((3, 0), dtype=np.int64)
    starts = np.concatenate(([0], ends[:-1]))
    starts, ends = starts[starts < ends], ends[starts < ends]
    grammar, hashes = Grammar(text, ends), _hashes(text)
    node, first, end, period = _crossing_runs(grammar, hashes, min_words)
    words, symbols = grammar.words, len(grammar.left)
    runs_from = np.searchsorted(node, np.arange(symbols + 1))
    holds = np.zeros(words + symbols, dtype=bool)
    for low, high in zip(grammar.levels, grammar.levels[1:]):
        part = slice(low - words, high - words)
        holds[low:high] = (np.diff(runs_from)[part] > 0) | holds[grammar.left[part]] | holds[grammar.right[part]]
    symbol, at, found = grammar.roots, starts, [np.zeros((3, 0), dtype=np.int64)]
    while len(symbol := symbol[keep := holds[symbol]]):
        at, k = at[keep], symbol - words
        own = runs_from[k + 1] - runs_from[k]
        run = np.arange(own.sum()) + np.repeat(runs_from[k] - np.cumsum(own) + own, own)
        moved = np.repeat(at - grammar.start[k], own)
        found.append(np.stack((first[run] + moved, end[run] + moved, period[run])))
        at = np.concatenate((at, at + grammar.middle[k] - grammar.start[k]))
        symbol = np.concatenate((grammar.left[k], grammar.right[k]))
    first, end, period = np.concatenate(found, axis=1)
    document = np.searchsorted(ends, first, side="right")
    opens, closes = first == starts[document], end == ends[document]
    whole = (opens | (text[first - 1] != text[first - 1 + period])) & (closes | (text[np.minimum(end, len(text) - 1)] != text[end - period]))
    runs = np.stack((first, end, period))[:, whole]
    return runs[:, np.lexsort(runs[[2, 0]])]


def _collapsed(texts: list[list[bytes]], min_words: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """Per tokenised document: its runs (start, length, period) and its text without the repeats."""
    ids: defaultdict[bytes, int] = defaultdict(count().__next__)
    text = np.array([ids[word] for words in texts for word in words], dtype=np.int64)
    ends = np.cumsum([len(words) for words in texts])
    first, end, period = periodic_runs(text, ends, min_words)
    drops = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(drops, first + period, 1)
    np.add.at(drops, end, -1)
    kept = np.cumsum(drops) == 0
    of = np.searchsorted(first, [0, *ends])
    for k, words in enumerate(texts):
        own, start = slice(of[k], of[k + 1]), ends[k] - len(words)
        if of[k] < of[k + 1]:
            words = compress(words, kept[start : ends[k]].tolist())
        yield np.stack((first[own] - start, end[own] - first[own], period[own]), axis=1), b" ".join(words)


def repeated_runs(text: Column, min_words: int = MIN_WORDS) -> Column:
    """The periodic runs of a text and the text without their repeats: a struct of ``runs`` and ``text``.

    Words are what white space (ASCII) separates.  A run is a stretch of at least
    ``min_words`` words and three times its smallest period that repeats with this
    period and that no neighbouring word continues; ``runs`` lists start (a word
    number from 0), length and period, by start, then period.  In ``text`` each run's
    words after its first period are gone and the others are joined by one space.
    A null or blank text has no runs and an empty text.  Memory grows with the
    longest text, by some 400 bytes a word.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    @F.arrow_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, text string")
    def of(texts: pa.Array) -> pa.Array:
        done: list[tuple[np.ndarray, bytes]] = []
        waiting: list[list[bytes]] = []
        size = 0
        for value in values(texts):
            waiting.append((value or "").encode("utf-8").split())
            size += len(waiting[-1])
            if size >= _CHUNK:
                done.extend(_collapsed(waiting, min_words))
                waiting, size = [], 0
        done.extend(_collapsed(waiting, min_words))
        rows = np.concatenate([np.zeros((0, 3), dtype=np.int64), *[runs for runs, _ in done]])
        offsets = pa.array(np.cumsum([0, *[len(runs) for runs, _ in done]]), pa.int32())
        runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(column) for column in rows.T], fields=list(run)))
        return pa.StructArray.from_arrays([runs, pa.array([text for _, text in done], pa.binary()).cast(pa.string())], ["runs", "text"])

    return of(text)


def collapse_repetition(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repetitive stretches of text cut down to one period each, and other texts untouched.

    Rows without a run keep their text as it is, null included; repeated rows and
    other columns stay.
    """
    found = docs.withColumn("text", F.struct("text", repeated_runs(F.col("text"), min_words).alias("found")))
    collapsed = F.when(F.size("text.found.runs") > 0, F.col("text.found.text")).otherwise(F.col("text.text"))
    return found.withColumn("text", collapsed).select(*docs.columns)


def repetition_report(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document, how repetitive it is.

    Returns doc_id; n_runs; start, length, period and exponent_milli (thousandths of
    length / period) of the run that repeats most often, the first of equal ones, or
    nulls; and SHA-256 digests of all runs (a line ``start,length,period`` each) and of
    the words left without repeats.  Repeated rows each return a row; other columns
    are ignored; an empty table gives no rows.
    """
    found = docs.select("doc_id", repeated_runs(F.col("text"), min_words).alias("found")).select("doc_id", "found.*")
    oftener = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    nothing = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    best = F.reduce("runs", nothing, lambda best, run: F.when(oftener(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "best.*", F.expr("best.length * 1000 div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"
    )
