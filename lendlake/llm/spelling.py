"""Spelling variants: words of a corpus that differ by one letter, each led to its common form.

A word is a point: how often it holds each letter.  One edit moves the point by
one letter gained, one lost, or both.  So words of one length lie in k-d trees,
and a word looks only into boxes that it can reach with one letter gained and one
lost (or, one length up, one gained).  What shares a box is then compared letter by letter.

The upper levels of the trees, fitted on a bounded sample of the words, deal the
words out to tasks: each word belongs to one cell and visits those it can reach.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.components import roots_of
from lendlake.llm.storage import stored, values

MIN_LETTERS, MIN_COUNT, COMMONER = 6, 5, 5
#: Words whose letters place the cells; a cell holds about so many words.
SAMPLE_WORDS, CELL_WORDS = 50_000, 8192

_WORD = re.compile("[A-Za-zÀ-ÿ]+")
_CAPITALS = {code: code + 32 for code in range(65, 91)}
_LETTERS = 26 + 64
_PLACE = np.zeros(256, dtype=np.int64)
_PLACE[97:123], _PLACE[192:] = np.arange(26), np.arange(26, _LETTERS)
_LEAF, _PAIRS = 32, 1 << 20


class Split(NamedTuple):
    """A k-d tree node: words that hold ``letter`` at most ``most`` times, and the others.

    All its words hold the letter ``low`` to ``high`` times.
    """

    letter: int
    most: int
    low: int
    high: int
    few: Split | int
    many: Split | int


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word holds each letter, one row a word; more than 255 count as 255."""
    codes = np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8)
    row = np.repeat(np.arange(len(words)), [len(word) for word in words])
    counts = np.bincount(row * _LETTERS + _PLACE[codes], minlength=len(words) * _LETTERS)
    return np.minimum(counts, 255).reshape(-1, _LETTERS).astype(np.int16)


def build_tree(counts: np.ndarray, leaf_rows: float) -> tuple[Split | int, list[np.ndarray]]:
    """A k-d tree over the rows of ``counts`` and the rows of each leaf; leaves are numbers."""
    leaves: list[np.ndarray] = []

    def grow(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> Split | int:
        if len(rows) > leaf_rows:
            own = counts[rows]
            middle = np.median(own, axis=0).astype(np.int16)
            most = np.stack((np.zeros_like(middle), middle, middle - 1))
            share = np.stack([(own <= m).mean(axis=0) for m in most])
            kind, letter = np.unravel_index(np.argmin(np.abs(share - 0.5)), share.shape)
            if 0 < share[kind, letter] < 1:
                cut = int(most[kind, letter])
                few = own[:, letter] <= cut
                few_high, many_low = high.copy(), low.copy()
                few_high[letter], many_low[letter] = cut, cut + 1
                bounds = int(low[letter]), int(high[letter])
                return Split(int(letter), cut, *bounds, grow(rows[few], low, few_high), grow(rows[~few], many_low, high))
        leaves.append(rows)
        return len(leaves) - 1

    zeros = np.zeros(_LETTERS, dtype=np.int64)
    return grow(np.arange(len(counts)), zeros, zeros + 255), leaves


def reachable(tree: Split | int, counts: np.ndarray, gained: int, lost: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf with the rows of ``counts`` that reach its box by so many letters gained and lost."""
    none = np.zeros(len(counts), dtype=np.int16)
    waiting = [(tree, np.arange(len(counts)), none, none)]
    while waiting:
        node, rows, up, down = waiting.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        own = counts[rows, node.letter]
        less = down + np.maximum(own - node.most, 0) - np.maximum(own - node.high, 0)
        more = up + np.maximum(node.most + 1 - own, 0) - np.maximum(node.low - own, 0)
        few, many = less <= lost, more <= gained
        waiting += [(node.few, rows[few], up[few], less[few]), (node.many, rows[many], more[many], down[many])]


def _codes(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(len(words), -1)


def near_pairs(words: list[str], others: list[str]) -> np.ndarray:
    """Pairs (row of ``words``, row of ``others``) that differ by one letter.

    ``words`` have one length; ``others`` have the same, so that a letter is replaced,
    or all one letter less, so that one is left out.
    """
    if not words or not others:
        return np.zeros((2, 0), dtype=np.int64)
    counts, other_counts = letter_counts(words), letter_counts(others)
    replaced = len(words[0]) == len(others[0])
    tree, leaves = build_tree(counts, _LEAF)
    # Letters held an odd number of times, as bits: one edit changes two of them at most.
    bit = np.uint64(1) << (np.arange(_LETTERS, dtype=np.uint64) % np.uint64(64))
    odd, other_odd = (np.bitwise_xor.reduce((c & 1).astype(np.uint64) * bit, axis=1) for c in (counts, other_counts))
    codes, other_codes = _codes(words), _codes(others)
    found = [np.zeros((2, 0), dtype=np.int64)]
    for leaf, all_rows in reachable(tree, other_counts, 1, int(replaced)):
        own, step = leaves[leaf], max(1, _PAIRS // max(len(leaves[leaf]), codes.shape[1]))
        for at in range(0, len(all_rows), step):
            rows = all_rows[at : at + step]
            a, b = np.nonzero(np.bitwise_count(odd[own][:, None] ^ other_odd[rows]) <= 2)
            a, b = own[a], rows[b]
            for low in range(0, len(a), limit := max(1, _PAIRS // codes.shape[1])):
                x, y = a[low : low + limit], b[low : low + limit]
                if replaced:
                    near = (codes[x] != other_codes[y]).sum(axis=1) == 1
                else:
                    ahead = np.logical_and.accumulate(codes[x, :-1] == other_codes[y], axis=1).sum(axis=1)
                    behind = np.logical_and.accumulate((codes[x, 1:] == other_codes[y])[:, ::-1], axis=1).sum(axis=1)
                    near = ahead + behind >= other_codes.shape[1]
                found.append(np.stack((x[near], y[near])))
    return np.concatenate(found, axis=1)


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """How often each word of ``min_letters`` letters or more occurs (word, n); A to Z count as a to z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            words = [(word.lower() if word.isascii() else word.translate(_CAPITALS), n) for word, n in seen.items() if len(word) >= min_letters]
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in words], pa.string()), pa.array([n for _, n in words], pa.int64())], ["word", "n"])

        seen: Counter[str] = Counter()
        for batch in batches:
            for text in values(batch.column(0)):
                seen.update(_WORD.findall(text or ""))
                if len(seen) > 100_000:
                    yield counted()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame, sample_words: int = SAMPLE_WORDS, cell_words: int = CELL_WORDS) -> DataFrame:
    """For each of the distinct ``words`` (word, n) with words one letter away: their number and the commonest.

    Returns word, n_near and near, a struct of n and word; of equally common words
    the first in alphabetical order.  Only a sample of ``sample_words`` words, which fits
    the cells, passes through the driver.
    """
    total = words.count()
    sample = [row.word for row in words.orderBy(F.xxhash64("word"), "word").limit(sample_words).select("word").collect()]
    trees: dict[int, Split | int] = {}
    for length in {len(word) for word in sample}:
        trees[length] = build_tree(letter_counts([w for w in sample if len(w) == length]), cell_words * len(sample) / total)[0]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby(batch["word"].str.len()):
                counts = letter_counts(part["word"].tolist())
                for target, gained, lost, role in ((length, 0, 0, 0), (length, 1, 1, 1), (length + 1, 1, 0, 2)):
                    for cell, rows in reachable(trees.get(target, 0), counts, gained, lost):
                        yield part.iloc[rows].assign(length=target, cell=cell, role=role)

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        own, *visitors = (cell[cell["role"] == role] for role in range(3))
        links = []
        for others in visitors:
            a, b = near_pairs(own["word"].tolist(), others["word"].tolist())
            a, b = own.iloc[a].reset_index(drop=True), others.iloc[b].reset_index(drop=True)
            # Words of one length visit each other, shorter ones are only ever visitors.
            for word, near in [(b, a)] if others is visitors[0] else [(b, a), (a, b)]:
                links.append(pd.DataFrame({"word": word["word"], "near": near["word"], "near_n": near["n"]}))
        found = pd.concat(links).sort_values(["near_n", "near"], ascending=[False, True]).groupby("word", as_index=False)
        return found.agg(n_near=("near", "size"), near_n=("near_n", "first"), near=("near", "first"))

    placed = words.mapInPandas(place, "word string, n bigint, length int, cell int, role int")
    found = placed.groupBy("length", "cell").applyInPandas(search, "word string, n_near bigint, near_n bigint, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("near")).select(
        "word", "n_near", F.struct((-F.col("near.n")).alias("n"), "near.word").alias("near")
    )


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, commoner: int = COMMONER) -> DataFrame:
    """The words of a corpus and the form that each is a variant of.

    Words are runs of Latin letters with at least ``min_letters`` letters and
    ``min_count`` occurrences.  Returns word; form, the commonest word that differs by
    one inserted, left out or replaced letter, if it occurs ``commoner`` times as often,
    else null; root, where following forms ends (the word itself without a form); n,
    n_near and form_n, the occurrences of the word, the number of words one letter
    away, and the occurrences of the form.  Null and empty texts hold no words;
    repeated rows count each; other columns are ignored.
    """
    words = stored(count_words(docs, min_letters).where(F.col("n") >= min_count), "words")
    near = F.when(F.col("near.n") >= commoner * F.col("n"), F.col("near"))
    linked = stored(
        words.join(near_words(words), "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), near.alias("form")),
        "near-words",
    )
    roots = roots_of(linked.where("form is not null").select(F.col("word").alias("node"), F.col("form.word").alias("parent")))
    return linked.join(roots.withColumnRenamed("node", "word"), "word", "left").select(
        "word", F.col("form.word").alias("form"), F.coalesce("parent", "word").alias("root"), "n", "n_near", F.col("form.n").alias("form_n")
    )
