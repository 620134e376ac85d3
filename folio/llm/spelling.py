"""Words and their spelling variants, found with permuterm rotations.

Every word is written with an end mark and turned around at each of its letters. Words
that differ by one letter then have rotations that are alike up to that letter: in the
sorted rotations they stand side by side. Each such group is read once, and every word in
it gets the number of its neighbours and the most frequent of them, so that pairs are
never written out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.ordering import with_position
from folio.llm.texts import parts, stored

END = "\0"
LONG = 200  # letters
HELD = 1 << 19  # different words

# A-Z in lower case, other letters up to U+00FF as they are, blanks for all else.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Runs of the letters A-Z, a-z and U+00C0 to U+00FF, as Latin-1. Only A-Z are put into
    lower case."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """``word, n`` for each different word in the column ``text`` of at least ``min_length``
    letters. Null texts have no words."""

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array([w.decode("latin-1") for w in counts], pa.string()), "n": pa.array(list(counts.values()), pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in parts(batches):
            for text in batch.column("text").to_pylist():
                counts.update(w for w in words_of(text or "") if len(w) >= min_length)
            if len(counts) >= HELD:
                yield rows(counts)
                counts = Counter()
        yield rows(counts)

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def prefixes(word: str) -> Iterator[tuple[str, bool, bool]]:
    """For each rotation of ``word`` and its end mark: the rotation without its last letter, true,
    and whether that letter differs from the one before it in the word; then the whole
    rotation, with which a word of one letter more begins, false and true.

    All rotations of a long word would take the square of its length, so digests of their
    two parts stand for them.
    """
    size = len(word)
    if size < LONG:
        turned = word + END + word
        for i in range(size + 1):
            if i:
                yield turned[i:i + size], True, i == 1 or word[i - 2] != word[i - 1]
            yield turned[i:i + size + 1], False, True
        return
    head, tail = xxhash.xxh3_128(), xxhash.xxh3_128()
    heads, tails = [head.hexdigest()], [tail.hexdigest()]
    for first, last in zip(word, reversed(word), strict=True):
        head.update(first.encode())
        tail.update(last.encode())
        heads.append(head.hexdigest())
        tails.append(tail.hexdigest())
    for i in range(size + 1):
        if i:
            # With one letter less, a word of exactly LONG letters is a short one.
            part = word[i:] + END + word[:i - 1] if size == LONG else tails[size - i] + END + heads[i - 1]
            yield part, True, i == 1 or word[i - 2] != word[i - 1]
        yield tails[size - i] + END + heads[i], False, True


def rotations(words: DataFrame) -> DataFrame:
    """``prefix, longer, single, number, n`` for all rotations of ``words``; see ``prefixes``."""

    def rows(held: list[tuple]) -> pa.RecordBatch:
        types = [pa.string(), pa.bool_(), pa.bool_(), pa.int64(), pa.int64()]
        columns = zip(*held, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          names=["prefix", "longer", "single", "number", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: list[tuple] = []
            for word, number, n in zip(*(batch.column(c).to_pylist() for c in ("word", "number", "n")), strict=True):
                for found in prefixes(word):
                    held.append((*found, number, n))
                    if len(held) == 1 << 16:
                        yield rows(held)
                        held = []
            if held:
                yield rows(held)

    return words.select("word", "number", "n").mapInArrow(run, "prefix string, longer boolean, single boolean, number long, n long")


def near_words(words: DataFrame) -> DataFrame:
    """``number, n_near, best`` for every word with a near one: how many there are, and the most
    frequent of them (``best.number``; ``best.rank`` is its count below zero).

    A group holds one word for each letter that its prefix can go on with, and the word that
    ends there. A letter that could be taken out at several places of a row of equal ones
    counts at the first.
    """
    best = F.struct((-F.col("n")).alias("rank"), F.col("number"))
    group = Window.partitionBy("prefix").orderBy(F.desc("longer"), F.desc("n"), "number")
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    longer, single = F.col("longer"), F.col("single")
    found = rotations(words).select(
        "number", "longer", "single", F.row_number().over(group).alias("place"),
        F.count(F.when(longer, 1)).over(whole).alias("others"),
        F.first(F.when(longer, best)).over(whole).alias("first"), F.nth_value(F.when(longer, best), 2).over(whole).alias("second"),
        F.max(F.when(~longer, best)).over(whole).alias("shorter"),
        F.count(F.when(longer & single, 1)).over(whole).alias("singles"),
        F.min(F.when(longer & single, best)).over(whole).alias("longest"))
    replaced = F.when(F.col("place") == 1, F.col("second")).otherwise(F.col("first"))
    shorter = F.when(single, F.col("shorter"))
    near = F.when(longer, F.col("others") - 1 + shorter.isNotNull().cast("long")).otherwise(F.col("singles"))
    return (found.select("number", near.alias("near"), F.when(longer, F.least(replaced, shorter)).otherwise(F.col("longest")).alias("best"))
            .where("near > 0").groupBy("number").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for rows of ``word, form``: where the forms lead to in the end. Each round
    doubles the length of the steps."""
    steps = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "forms")
    while not steps.where("moved").isEmpty():
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
    return steps.select("word", "root")


def variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The usual form of each word in ``words`` (``word, n``; rows of one word are added up).

    Two words are near if one inserted, deleted or replaced letter makes them equal. A word's
    ``form`` is its most frequent near word (the first in order of code points, if several
    are), if that is at least ``ratio`` times as frequent; otherwise the word is itself the
    usual form, and ``form`` and ``form_n`` are null. ``root`` is where the forms lead to.
    ``n_near`` counts the near words. Null words and those that hold U+0000 are left out.
    """
    counted = words.where(~F.col("word").contains(END)).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    # Numbers follow the order of code points, and are shorter than the words.
    numbered = stored(with_position(counted, [F.col("word")], "number"), "words")
    near = near_words(numbered).select("number", "n_near", F.col("best.number").alias("form_number"), (-F.col("best.rank")).alias("form_n"))
    usual = F.col("form_n") >= ratio * F.col("n")
    judged = numbered.join(near, "number", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("form_number")).alias("form_number"),
        F.when(usual, F.col("form_n")).alias("form_n"))
    names = numbered.select(F.col("number").alias("form_number"), F.col("word").alias("form"))
    found = stored(judged.join(names, "form_number", "left"), "near-words")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
