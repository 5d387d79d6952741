"""Spelling variants against a comparison of all words, on words made up here."""

import random

from lendlake.llm.spelling import near_pairs, near_words, spelling_variants


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def vocabulary(draw, size):
    return sorted({"".join(draw.choices("abé", k=draw.randrange(6, 10))) for _ in range(size)} | {"a" * 400, "a" * 399, "a" * 398 + "b"})


def test_near_pairs_equal_brute_force():
    words = vocabulary(random.Random(1), 2500)
    for length in range(6, 10):
        own = [word for word in words if len(word) == length]
        for others in (own, [word for word in words if len(word) == length - 1]):
            found = near_pairs(own, others)
            assert {(own[a], others[b]) for a, b in found.T} == {(a, b) for a in own for b in others if one_letter_apart(a, b)}
            assert found.shape[1] == len(set(map(tuple, found.T)))


def test_small_cells_lose_no_pair(spark):
    draw = random.Random(2)
    words = {word: draw.randrange(1, 9) for word in vocabulary(draw, 300)}
    found = {r.word: r for r in near_words(spark.createDataFrame(list(words.items()), "word string, n long"), sample_words=100, cell_words=20).collect()}
    for word in words:
        near = sorted((-words[other], other) for other in words if one_letter_apart(word, other))
        assert (word in found) == bool(near)
        if near:
            assert (found[word].n_near, -found[word].near.n, found[word].near.word) == (len(near), *near[0])


def test_variants_lead_to_the_common_form(spark):
    # Made-up texts with misspelt words.
    counts = {"received": 125, "recieved": 5, "receved": 25, "receve": 5, "Straßen": 30, "Strassen": 6, "strasen": 5, "shorts": 4, "letter": 9, "latter": 9}
    texts = [" ".join([word] * n) + "." for word, n in counts.items()] + [None, "", " \n", "LETTER;letter", "LETTER;letter", "é" * 30_000]
    docs = spark.createDataFrame([(text, "x") for text in texts], "text string, word string")
    rows = {r.word: r for r in spelling_variants(docs).collect()}
    assert {word: (r.form, r.root, r.n, r.n_near, r.form_n) for word, r in rows.items()} == {
        "received": (None, "received", 125, 1, None),
        "recieved": ("receved", "received", 5, 1, 25),
        "receved": ("received", "received", 25, 3, 125),
        "receve": ("receved", "received", 5, 1, 25),
        "straßen": (None, "straßen", 30, 1, None),
        "strassen": (None, "strassen", 6, 1, None),
        "strasen": ("straßen", "straßen", 5, 2, 30),
        "letter": (None, "letter", 13, 1, None),
        "latter": (None, "latter", 9, 1, None),
    }
    assert spelling_variants(docs.limit(0)).count() == 0
