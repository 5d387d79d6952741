"""Periodic runs against brute force, on texts made up here."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from lendlake.llm.repetition import collapse_repetition, periodic_runs, repetition_report


def runs_of(words, least=24):
    """Every run by trying each period at each place."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            stretch = words[start:end]
            smallest = next(q for q in range(1, period + 1) if stretch[q:] == stretch[:-q])
            if len(stretch) >= max(least, 3 * period) and smallest == period:
                found.append((start, len(stretch), period))
            start = max(end - period + 1, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(draw):
    words = []
    for _ in range(draw.randrange(5)):
        period = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randrange(1, 30))]
        words += (period * 120)[: draw.randrange(1, 120)]
    return words


def test_runs_of_many_texts_at_once_equal_brute_force():
    draw = random.Random(3)
    for _ in range(150):
        texts = [repetitive(draw) for _ in range(draw.randrange(1, 6))]
        ends = np.cumsum([len(words) for words in texts])
        expected = [[end - len(words) + s, end - len(words) + s + n, p] for words, end in zip(texts, ends) for s, n, p in runs_of(words)]
        assert periodic_runs(np.array(sum(texts, []), dtype=np.int64), ends).T.tolist() == expected


def test_report_and_collapsed_texts(spark):
    draw = random.Random(4)
    texts = [None, "", " \n ", "one", "a b " * 12, "a b " * 11, "x y  z", "word " * 30_000, "same " * 24, "same " * 24]
    texts += [" ".join("abcdefghi"[w] for w in repetitive(draw)) for _ in range(60)]
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, runs int")
    collapsed = {r.doc_id: r.text for r in collapse_repetition(docs).collect()}
    for row in repetition_report(docs).collect():
        words = (texts[row.doc_id] or "").encode().split()
        runs = runs_of(words) if len(words) < 9999 else [(0, len(words), 1)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = b" ".join(word for i, word in enumerate(words) if i not in gone)
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        best = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=(None,) * 3)
        assert row.n_runs == len(runs) and (row.start, row.length, row.period) == best
        assert row.exponent_milli == (best[1] * 1000 // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest() and row.collapsed_sha256 == hashlib.sha256(kept).hexdigest()
        assert collapsed[row.doc_id] == (kept.decode() if runs else texts[row.doc_id])
    assert repetition_report(docs.limit(0)).count() == 0 and collapse_repetition(docs.where(F.col("doc_id") < 0)).columns == docs.columns
