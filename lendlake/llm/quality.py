"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages.  Labels exist for documents only; a gated
attention network learns which passages decide them, and the document's score
comes from the attention-weighted mean of its encoded passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.storage import values

PASSAGE_BYTES = 512
TRAIN_DOCUMENTS = 6000
TRAIN_PASSAGES = 32  # of each training document, evenly spread; all passages count when a text is scored
WORD_GROUPS = 128
PENALTY = 0.001  # on the squared weights of word groups, so that rare wording decides little

_PIECE = 1 << 20  # bytes measured at once, a multiple of PASSAGE_BYTES
_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:'\"()-", "!?", "|")
SIGNALS = len(_KINDS) + 7 + WORD_GROUPS


def _classes() -> np.ndarray:
    """The kind of each byte: one of the listed kinds, another ASCII character, or part of a non-ASCII one."""
    kinds = np.full(256, len(_KINDS), dtype=np.uint8)
    kinds[128:] = len(_KINDS) + 1
    for kind, characters in enumerate(_KINDS):
        kinds[list(characters.encode())] = kind
    return kinds


_CLASS = _classes()


def passage_signals(text: str | None) -> Iterator[np.ndarray]:
    """Rows of SIGNALS numbers, one for each passage of PASSAGE_BYTES bytes; an empty text is one passage of zeros.

    They are the shares of each kind of byte, the share of words that repeat the
    word before or stand again within eight words, the share of words unlike any
    other of the passage, mean word length, how full the passage is, and how often
    words of each of WORD_GROUPS hashed groups occur.  Long texts come in parts.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    if not raw:
        yield np.zeros((1, SIGNALS), dtype=np.float32)
    for at in range(0, len(raw), _PIECE):
        yield _signals(raw[at : at + _PIECE]).astype(np.float32)


def _signals(raw: bytes) -> np.ndarray:
    kinds = _CLASS[np.frombuffer(raw, dtype=np.uint8)]
    count = -(-len(raw) // PASSAGE_BYTES)
    size = np.full(count, PASSAGE_BYTES)
    size[-1] = len(raw) - PASSAGE_BYTES * (count - 1)
    passage = np.repeat(np.arange(count), size)
    shares = np.bincount(passage * 16 + kinds, minlength=count * 16).reshape(count, 16)[:, : len(_KINDS) + 2] / size[:, None]

    space = (kinds == 3) | (kinds == 4)
    first = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(first):
        return np.column_stack((shares, np.zeros((count, 4)), size / PASSAGE_BYTES, np.zeros((count, WORD_GROUPS))))
    last = np.append(np.flatnonzero(space & np.concatenate(([False], ~space[:-1]))), len(raw))[: len(first)]
    # A word is told by its first eight bytes and its length.
    eight = np.ndarray(len(raw), dtype="<u8", buffer=raw + bytes(8), strides=(1,))[first]
    length = last - first
    kept = np.uint64(2**64 - 1) >> (8 * np.maximum(0, 8 - length)).astype(np.uint64)
    word = ((eight & kept) * np.uint64(0x9E3779B97F4A7C15)) ^ length.astype(np.uint64)
    of = first // PASSAGE_BYTES
    words = np.maximum(np.bincount(of, minlength=count), 1)
    again = np.zeros(len(word), dtype=bool)
    again[1:] = word[1:] == word[:-1]
    near = again.copy()
    for back in range(2, 9):
        near[back:] |= word[back:] == word[:-back]
    ordered = np.sort((word >> np.uint64(20)) | (of.astype(np.uint64) << np.uint64(44)))
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    distinct = np.bincount((ordered[new] >> np.uint64(44)).astype(np.int64), minlength=count)
    per_word = [np.bincount(of, weights=values, minlength=count) / words for values in (again, near, np.minimum(length, 40) / 20)]
    group = ((word * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype(np.int64) % WORD_GROUPS
    wording = np.bincount(of * WORD_GROUPS + group, minlength=count * WORD_GROUPS).reshape(count, WORD_GROUPS)
    return np.column_stack((shares, *per_word, distinct / words, size / PASSAGE_BYTES, wording / np.sqrt(words)[:, None]))


@dataclass
class QualityModel:
    """Encoder, gated attention and classifier; all are small matrices."""

    encode: np.ndarray
    gate: np.ndarray
    tune: np.ndarray
    attend: np.ndarray
    classify: np.ndarray

    def code(self, signals: np.ndarray) -> np.ndarray:
        """Passages as the attention sees them."""
        return np.tanh(signals @ self.encode[:-1] + self.encode[-1])

    def weigh(self, coded: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of bags of coded passages; ``starts`` are the bags' first rows."""
        tune, gate = np.tanh(coded @ self.tune), 1 / (1 + np.exp(-coded @ self.gate))
        size = np.diff(np.append(starts, len(coded)))
        weight = np.exp(np.clip((tune * gate) @ self.attend, -30, 30))
        weight /= np.repeat(np.add.reduceat(weight, starts), size)
        bag = np.add.reduceat(coded * weight[:, None], starts)
        score = 1 / (1 + np.exp(-np.clip(bag @ self.classify[:-1] + self.classify[-1], -30, 30)))
        return {"tune": tune, "gate": gate, "size": size, "weight": weight, "bag": bag, "score": score}

    def score(self, text: str | None) -> float:
        coded = np.concatenate([self.code(signals) for signals in passage_signals(text)])
        return float(self.weigh(coded, np.array([0]))["score"][0])


def fit(signals: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int = 400, width: int = 16, heads: int = 8, penalty: float = PENALTY) -> QualityModel:
    """Fit a model to labelled bags by gradient descent (Adam) on the log loss."""
    draw = np.random.default_rng(11)
    shapes = {"encode": (signals.shape[1] + 1, width), "gate": (width, heads), "tune": (width, heads), "attend": (heads,), "classify": (width + 1,)}
    values = {name: draw.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32) for name, shape in shapes.items()}
    values["encode"][-1 - WORD_GROUPS : -1] = 0
    mean, square = ({name: np.zeros(shape, dtype=np.float32) for name, shape in shapes.items()} for _ in range(2))
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9)).astype(np.float32)
    for step in range(1, steps + 1):
        model = QualityModel(**values)
        passages = model.code(signals)
        f = model.weigh(passages, starts)
        error = (f["score"] - labels) * balance / len(labels)
        each = np.repeat(error, f["size"])
        toward = each[:, None] * model.classify[:-1]
        pull = (passages * toward).sum(axis=1)
        centre = np.repeat(np.add.reduceat(f["weight"] * pull, starts), f["size"])
        energy = f["weight"] * (pull - centre)
        mixed = energy[:, None] * model.attend
        tune, gate = mixed * f["gate"] * (1 - f["tune"] ** 2), mixed * f["tune"] * f["gate"] * (1 - f["gate"])
        coded = toward * f["weight"][:, None] + tune @ model.tune.T + gate @ model.gate.T
        inner = coded * (1 - passages**2)
        slope = {
            "encode": np.vstack((signals.T @ inner, inner.sum(axis=0))),
            "gate": passages.T @ gate,
            "tune": passages.T @ tune,
            "attend": (f["tune"] * f["gate"]).T @ energy,
            "classify": np.append(f["bag"].T @ error, error.sum()),
        }
        slope["encode"][-1 - WORD_GROUPS : -1] += penalty * model.encode[-1 - WORD_GROUPS : -1]
        for name, by in slope.items():
            mean[name] = 0.9 * mean[name] + 0.1 * by
            square[name] = 0.999 * square[name] + 0.001 * by**2
            rate = 0.03 * min(1.0, 2 * (1 - step / (steps + 1)))
            values[name] = values[name] - rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(**values)


def train_quality_model(docs: DataFrame, labels: DataFrame, max_documents: int = TRAIN_DOCUMENTS) -> QualityModel | None:
    """Fit a model on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    At most ``max_documents`` labelled documents are used, drawn by a hash of
    their id, and TRAIN_PASSAGES passages of each.  Only these passages' signals
    reach the driver.  Returns None if the labels are not of both kinds.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("label"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_documents)

    def spread(text: str | None) -> bytes:
        rows = np.concatenate(list(passage_signals(text)))
        return rows[np.unique(np.linspace(0, len(rows) - 1, TRAIN_PASSAGES).astype(int))].tobytes()

    @F.arrow_udf("binary")
    def signals(texts: pa.Array) -> pa.Array:
        return pa.array([spread(text) for text in values(texts)], pa.binary())

    # The sample has a fixed bound, so it may be sent to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "label", signals("text").alias("signals")).collect()
    if len({row["label"] for row in rows}) < 2:
        return None
    rows.sort(key=lambda row: (row["doc_id"], row["label"], bytes(row["signals"])))
    bags = [np.frombuffer(row["signals"], dtype=np.float32).reshape(-1, SIGNALS) for row in rows]
    starts = np.cumsum([0, *map(len, bags[:-1])])
    return fit(np.concatenate(bags), starts, np.array([row["label"] for row in rows], dtype=np.float32))


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """The chance that a text is of good quality, 0 to 1; null and empty texts are scored as empty ones.

    Without a model every text scores 0.5.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([0.5 if model is None else model.score(text) for text in values(texts)], pa.float64())

    return score(text)


def keep_good_documents(docs: DataFrame, model: QualityModel | None, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``; columns and texts are unchanged."""
    return docs.where(quality_score(F.col("text"), model) >= least)
