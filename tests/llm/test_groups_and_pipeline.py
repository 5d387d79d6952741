"""Near-duplicate groups against brute force, repeatable training, and the whole corpus pipeline, on texts made up here."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from lendlake.llm import language, simhash


def prose(draw, words, vowels="aeiou"):
    return " ".join("".join(draw.choice("bdfgklmnprst") + draw.choice(vowels) for _ in range(draw.randint(1, 4))) for _ in range(words))


def slow_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def test_fingerprints_and_groups_equal_brute_force(spark):
    draw = random.Random(11)
    texts = [None, "", " \n", "One", "one  TWO", "Ä b c d e", "same words here now", "same words here now"]
    for _ in range(12):
        words = prose(draw, 250).split()
        for _ in range(8):  # each text a slightly changed copy of the last, so that groups are chains
            words[draw.randrange(250)] = prose(draw, 1)
            texts.append(" ".join(words))
    ids = draw.sample(range(1000), len(texts))
    ids[20] = ids[30] = None
    prints = [slow_fingerprint(text) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[k] for k in range(len(texts)) if (prints[i] ^ prints[k]).bit_count() <= 4) for i in range(len(texts))]
    name = lambda i: min((ids[k] for k in range(len(texts)) if group[k] == group[i] and ids[k] is not None), default=None)
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    got = sorted((r.fingerprint % 2**64, str(r.doc_id), r.component_id) for r in simhash.near_duplicate_groups(docs).collect())
    assert got == sorted((prints[i], str(ids[i]), name(i)) for i in range(len(texts)))
    assert len(set(group)) < len(texts) - 20


def test_language_models_do_not_depend_on_partitions(spark):
    draw = random.Random(12)
    docs = spark.createDataFrame([(prose(draw, 8, "aeiou" if k % 2 else "äöüy"), "ab"[k % 2]) for k in range(400)], "text string, lang string")
    one, other = (language.train_language_model(docs.repartition(n), max_documents=150) for n in (1, 7))
    assert np.array_equal(one.weights, other.weights) and one.temperature == other.temperature
    assert 0.011 < one.temperature < 9.9 and language.train_language_model(docs.where("lang = 'a'"), max_languages=1).languages == ["a"]


def test_pipeline_from_documents_to_sequences(spark, tmp_path):
    draw = random.Random(13)
    good = [prose(draw, 200) for _ in range(60)]
    bad = [" | ".join(text.upper().split()[:5] * 30) for text in good]
    item = prose(draw, 30)
    texts = [*good, *bad, good[0], f"{good[1]} {item} end", None, ""]
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for folder, keep in (("full", "true"), ("empty", "false")):
        for name, (values, schema) in tables.items():
            spark.createDataFrame(values, schema).where(keep).write.parquet(f"{tmp_path}/{folder}/{name}.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/full")
    kept = {row.doc_id for row in packed.select("doc_id").distinct().collect()}
    assert kept >= set(range(2, 60)) and not kept & set(range(60, 120)) and len(kept & {0, 120}) == 1
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0


def test_changes_are_counted_by_source(spark):
    schema = "doc_id long, text string, source string"
    before = spark.createDataFrame([(1, "abc", "a"), (2, "de", "a"), (3, None, "a"), (4, "x", None), (4, "x", None), (5, "gone", "b")], schema)
    after = spark.createDataFrame([(1, "abc", "a"), (2, "d", "a"), (4, "x", None)], schema)
    got = {row[0]: tuple(row)[1:] for row in corpus_pipeline.changes_by_source(before, after).collect()}
    assert got == {"a": (3, 2, 1, 1, 5, 4), None: (2, 1, 1, 0, 2, 1), "b": (1, 0, 1, 0, 4, 0)}
    assert corpus_pipeline.changes_by_source(before.limit(0), after.limit(0)).count() == 0
