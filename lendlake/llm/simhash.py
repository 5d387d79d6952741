"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Fingerprints within d bits of each other agree on at least one of d + 1 blocks
of bits.  So the trie is built d + 1 times, each with another block first, and
dealt out by that block.  Below it, pairs of trie nodes are walked together:
each step down adds the bits in which the two nodes differ, and a pair is given
up once it exceeds the budget or once all its fingerprints are linked already.
Only equal fingerprints' first occurrence enters the tries, and each task returns
a link per fingerprint, not per pair, so groups of copies never expand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.components import connected_components
from lendlake.llm.storage import stored, values

SHINGLE_WORDS, MAX_BITS = 4, 4

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE = np.arange(8) * 256

#: Node pairs walked at once, and the rows of both nodes up to which they are compared directly.
_FRONT, _SMALL = 1 << 17, 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 if it has no words."""
    tokens = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not tokens:
        return 0
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    last = ends[words - 1 :] if len(tokens) >= words else ends[-1:]
    first = np.concatenate(([0], ends[: len(last) - 1] + 1))
    joined, digest = b" ".join(tokens), xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first.tolist(), last.tolist())], dtype=">u8")
    bytes_seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE).ravel(), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits((bytes_seen @ _BITS) * 2 > len(hashes)).tobytes(), "big")


def fingerprints(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of a text column, as a signed long with the same 64 bits."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(text, words) for text in values(texts)], dtype=np.uint64).view(np.int64))

    return of(text)


def _turned(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits)) if bits else value


class _Links:
    """Groups of linked rows of one sorted array."""

    def __init__(self, rows: int):
        self.root = np.arange(rows)
        self.changes = np.arange(rows)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        root = self.root
        while True:
            x, y = root[a], root[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(above := root[root], root):
                root = above
        self.root = root
        self.changes = np.concatenate(([0], np.cumsum(root[1:] != root[:-1])))

    def one_group(self, pairs: np.ndarray) -> np.ndarray:
        """Which node pairs hold rows of a single group only."""
        a, a_end, b, b_end = pairs[:4]
        same = lambda first, end: self.changes[first] == self.changes[end - 1]
        return same(a, a_end) & same(b, b_end) & (self.root[a] == self.root[b])


def trie_links(keys: np.ndarray, first_bits: int, budget: int) -> np.ndarray:
    """For each of the sorted distinct ``keys``, the row of its group of keys linked within ``budget`` bits.

    Only keys that agree in their first ``first_bits`` bits are compared.
    """
    links = _Links(len(keys))
    edges = np.flatnonzero(np.diff(keys >> np.uint64(64 - first_bits))) + 1
    start, end = np.concatenate(([0], edges)), np.concatenate((edges, [len(keys)]))
    # A node is a range of rows; a column of a front: first node, second node, bits that differ so far.
    whole = np.stack((start, end, start, end, np.zeros_like(start)))[:, end - start > 1]
    waiting = [(first_bits, whole)]
    while waiting:
        depth, pairs = waiting.pop()
        if pairs.shape[1] > _FRONT:
            waiting.append((depth, pairs[:, _FRONT:]))
            pairs = pairs[:, :_FRONT]
        pairs = pairs[:, ~links.one_group(pairs)]
        a, a_end, b, b_end, off = pairs
        small = (a_end - a) + (b_end - b) <= _SMALL
        if depth == 64:
            small[:] = True
        if small.any():
            x, x_end, y, y_end, _ = pairs[:, small]
            width = y_end - y
            count = (x_end - x) * width
            pair = np.repeat(np.arange(len(x)), count)
            nth = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
            i, j = x[pair] + nth // width[pair], y[pair] + nth % width[pair]
            near = np.bitwise_count(keys[i] ^ keys[j]) <= budget
            links.add(i[near], j[near])
        if small.all():
            continue
        a, a_end, b, b_end, off = pairs[:, ~small]
        shift = np.uint64(63 - depth)
        halves = lambda first, end: np.minimum(np.searchsorted(keys, ((keys[first] >> shift) | np.uint64(1)) << shift), end)
        a_half, b_half = halves(a, a_end), halves(b, b_end)
        same = a == b
        equal = np.concatenate((np.stack((a, a_half, b, b_half, off)), np.stack((a_half, a_end, b_half, b_end, off))), axis=1)
        across = np.concatenate((np.stack((a, a_half, b_half, b_end, off + 1)), np.stack((a_half, a_end, b, b_half, off + 1))[:, ~same]), axis=1)
        # Nearer pairs are walked first: once they are linked, many of the others need no walk.
        for found in (across, equal):
            alive = (found[0] < found[1]) & (found[2] < found[3]) & (found[4] <= budget)
            alive &= (found[0] != found[2]) | (found[1] - found[0] > 1)
            if alive.any():
                waiting.append((depth + 1, found[:, alive]))
    return links.root


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that join every two distinct fingerprints within ``max_bits`` bits, directly or through others.

    ``prints`` has fingerprint and first_id.  The ends a and b of a link are structs
    that sort by first_id, nulls last, and then by fingerprint.
    """
    blocks = max_bits + 1
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    least = min(b - a for a, b in zip(cuts, cuts[1:]))
    value = F.col("fingerprint")
    trie = F.explode(F.array(*[F.struct(F.lit(k).alias("trie"), _turned(value, cut).alias("turned")) for k, cut in enumerate(cuts[:-1])]))
    rows = prints.select(trie.alias("t"), F.col("first_id").cast("string")).select(
        "t.trie", "t.turned", F.shiftrightunsigned("t.turned", 64 - least).alias("block"), "first_id"
    )

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def linked(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
            for trie, part in rows.groupby("trie"):
                keys = part["turned"].to_numpy().view(np.uint64)
                order = np.argsort(keys)
                keys, ids = keys[order], part["first_id"].to_numpy()[order]
                root = trie_links(keys, least, max_bits)
                back = np.uint64(cuts[trie])
                original = ((keys >> back) | (keys << (np.uint64(64) - back))) if cuts[trie] else keys
                other = np.flatnonzero(root != np.arange(len(root)))
                ends = {"a": other, "b": root[other]}
                yield pd.DataFrame({name: column for end, rows in ends.items() for name, column in ((f"{end}_id", ids[rows]), (end, original[rows].view(np.int64)))})

        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) > 1 << 20:  # whole blocks go on, the last one may still grow
                rows = pd.concat(held)
                last = (rows["trie"] == rows["trie"].iloc[-1]) & (rows["block"] == rows["block"].iloc[-1])
                yield from linked(rows[~last])
                held = [rows[last]]
        if held:
            yield from linked(pd.concat(held))

    links = rows.repartition("trie", "block").sortWithinPartitions("trie", "block").mapInPandas(join, "a_id string, a bigint, b_id string, b bigint")
    kind = prints.schema["first_id"].dataType
    end = lambda name: F.struct(F.col(f"{name}_id").isNull().alias("unnamed"), F.col(f"{name}_id").cast(kind).alias("id"), F.col(name).alias("fingerprint"))
    return links.select(end("a").alias("a"), end("b").alias("b"))


def _named_fingerprints(docs: DataFrame, words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Each document's fingerprint, and per distinct fingerprint its smallest doc_id and its group's."""
    prints = stored(docs.select("doc_id", fingerprints(F.col("text"), words).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_fingerprints(distinct, max_bits)).select("node.fingerprint", F.col("component.id").alias("component_id"))
    named = distinct.join(groups, "fingerprint", "left").select("fingerprint", "first_id", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints, stored(named, "named-fingerprints")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint and group.

    Returns doc_id, fingerprint (signed long) and component_id, the smallest
    doc_id that chains of fingerprints within ``max_bits`` bits lead to.  Texts
    that are null or hold no words share the fingerprint 0 and link like others.
    Repeated rows each return a row; null ids name no group unless all of its ids
    are null; other columns are ignored; an empty table gives no rows.
    """
    prints, named = _named_fingerprints(docs, words, max_bits)
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one that names it.

    Rows whose doc_id is null stay, as they cannot be told apart; of repeated
    rows with one doc_id all stay or go together.  Columns are unchanged.
    """
    _, named = _named_fingerprints(docs, words, max_bits)
    kept = "_".join(["kept", *docs.columns])
    # Only ids that name a group are looked up, so copies of one text never meet in a join.
    naming = named.where("first_id = component_id").select(F.col("first_id").alias("doc_id"), F.lit(True).alias(kept))
    return docs.join(naming.distinct(), "doc_id", "left").where(F.col(kept).isNotNull() | F.col("doc_id").isNull()).select(*docs.columns)
