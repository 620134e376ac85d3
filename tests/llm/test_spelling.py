"""Spelling variants against a comparison of all pairs. All words are made up."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from folio.llm import spelling


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts, ratio=10):
    forms, n_near = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        n_near[word] = len(others)
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best is not None and counts[best] >= ratio * n else None
    out = {}
    for word, n in counts.items():
        root = word
        while forms[root] is not None:
            root = forms[root]
        out[word] = (forms[word], root, n, n_near[word], counts.get(forms[word]))
    return out


def made_up_words():
    rng = random.Random(2)
    words = Counter()
    for _ in range(40):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(1, 8)))
        for n in (3000, 200, 11, 1):
            words[word] += n
            at = rng.randrange(len(word) + 1)
            word = rng.choice([word[:at] + rng.choice("aboü") + word[at + rng.randrange(2):], word[:at] + word[at + 1:]])
    for size in (spelling.LONG - 1, spelling.LONG, spelling.LONG + 1, 3000):
        long = "".join(rng.choice("xy") for _ in range(size))
        words.update({long: 50, long[:9] + "z" + long[10:]: 5, long + "y": 4, long[1:]: 3})
    words["aaaaaaaa"] = words["aaaaaaa"] = 7
    return words


def test_variants_are_those_of_all_pairs(spark):
    counts = made_up_words()
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    halves = table.withColumn("n", F.expr("n div 2")).union(table.withColumn("n", F.expr("n - n div 2")))
    rows = halves.union(spark.createDataFrame([(None, 4), ("a\0b", 9)], "word string, n long"))
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.variants(rows.repartition(3)).collect()}
    assert found == plain_variants(counts)
    assert any(v[0] not in (None, v[1]) for v in found.values())


def test_words_of_whole_texts(spark):
    texts = ["Straße Élan élan ÉLAN", None, "", "one1one, ONE oneİone x÷y 一word word", "longest " * 9]
    docs = spark.createDataFrame([(t, 5) for t in texts], "text string, n int")
    found = {r["word"]: r["n"] for r in spelling.word_counts(docs, 3).collect()}
    assert found == {"straße": 1, "Élan": 2, "élan": 1, "one": 5, "x÷y": 1, "word": 2, "longest": 9}
    assert spelling.variants(spelling.word_counts(docs.limit(0))).count() == 0


@pytest.mark.parametrize("word", ["", "a", "abc"])
def test_rotations_name_each_part_once(word):
    found = list(spelling.prefixes(word))
    assert len(found) == 2 * len(word) + 1
    assert len({f for f, longer, _ in found if not longer}) == len(word) + 1
