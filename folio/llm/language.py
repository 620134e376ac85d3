"""Language identification in two steps: first the language family, then, inside it,
one-versus-one linear support vector machines between its closely related languages.

Texts are represented by hashed counts of their byte pairs and triples. Every
decision, between families as well as between languages, is a linear support vector
machine (squared hinge loss) trained on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.texts import parts, utf8

UNDETERMINED = "und"
BITS = 13  # hashed features: 2 ** BITS
#: ISO 639-1 codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi fo",
    "romance": "fr es pt it ro ca gl oc ast la",
    "slavic": "ru uk be pl cs sk sl hr sr bs mk bg",
    "baltic": "lt lv",
    "celtic": "ga gd cy br",
    "uralic": "fi et hu se",
    "turkic": "tr az uz kk ky tk tt",
    "indic": "hi ur bn pa gu mr ne si",
    "iranian": "fa ps ku tg",
    "semitic": "ar he mt am",
    "dravidian": "ta te kn ml",
    "austronesian": "id ms tl jv mi",
    "sinitic": "zh",
    "austroasiatic": "vi km",
}


def family_of(lang: str) -> str:
    code = lang.lower().replace("_", "-").split("-")[0]
    return next((name for name, codes in FAMILIES.items() if code in codes.split()), lang)


@dataclass
class Model:
    """Languages by family, and one weight column for each pairwise decision.

    ``duels`` lists (first, second) in the order of the columns: pairs of families,
    then pairs of languages that share a family. A positive margin speaks for the first.
    """

    families: dict[str, list[str]]
    duels: list[tuple[str, str]]
    weights: np.ndarray  # features x duels
    biases: np.ndarray


def features(column: pa.Array) -> np.ndarray:
    """One row per text: square roots of hashed byte pair and triple counts, unit length.

    Case is folded and everything but letters counts as a blank, so markup and digits
    carry no weight. The whole text is counted.
    """
    letters = np.arange(256, dtype=np.uint32)
    letters[:128] = [c if chr(c).isalpha() else 32 for c in range(128)]
    data, starts = utf8(pc.utf8_lower(pc.fill_null(column, "")))
    codes = letters[data]
    # Padded, so that the last two bytes of the last text have a triple as well.
    padded = np.concatenate([codes, np.full(2, 32, np.uint32)])
    pairs = padded[:-2] * np.uint32(256) + padded[1:-1]
    mix = lambda x, by: ((x * np.uint32(by)) >> np.uint32(32 - BITS)).astype(np.int64)
    two, three = mix(pairs + np.uint32(1), 2654435769), mix(pairs * np.uint32(256) + padded[2:] + np.uint32(7), 2246822519)
    out = np.zeros((len(starts) - 1, 1 << BITS), np.float32)
    for i, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
        if b - a > 1:
            out[i] = np.bincount(two[a:b - 1], minlength=1 << BITS)
            out[i] += np.bincount(three[a:b - 2], minlength=1 << BITS)
    np.sqrt(out, out=out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def train_svm(x: np.ndarray, y: np.ndarray, strength: float = 20.0, rounds: int = 150) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss for labels 1 and -1, by
    accelerated gradient steps over all rows; both classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w = look = np.zeros(x.shape[1], np.float32)
    step = 1.0 / (1.0 + 2 * strength * 2.0)  # rows have a squared length of 2
    for i in range(rounds):
        short = np.maximum(0, 1 - y * (x @ look))
        new = look - step * (look - 2 * strength * (x.T @ (share * y * short)))
        look, w = new + i / (i + 3) * (new - w), new
    return w[:-1], float(w[-1])


def train(docs: DataFrame, per_language: int = 500, seed: int = 7) -> Model | None:
    """Fit the model on about ``per_language`` documents of each language.

    The sample is the only bounded part: rows are chosen by a hash of their text over
    the whole table, and only their hashed counts reach the driver. Rows without text
    or language teach nothing; None if no row is left.
    """
    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return None
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, per_language / n)).otherwise(share)
    unit = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) / F.lit(1 << 30)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = features(part.column("text")).astype(np.float16)
                kept = [np.flatnonzero(r) for r in rows]
                yield pa.record_batch({"lang": part.column("lang"),
                                       "at": pa.array([k.astype(np.uint16).tobytes() for k in kept], pa.binary()),
                                       "value": pa.array([r[k].tobytes() for r, k in zip(rows, kept, strict=True)], pa.binary())})

    sample = labelled.where(unit < share).mapInArrow(counted, "lang string, at binary, value binary").collect()
    rows: dict[str, list] = {}
    for r in sorted(sample, key=lambda r: (r["lang"], bytes(r["at"]), bytes(r["value"]))):
        rows.setdefault(r["lang"], []).append((np.frombuffer(r["at"], np.uint16), np.frombuffer(r["value"], np.float16)))
    if not rows:
        return None

    def dense(some: list) -> np.ndarray:
        out = np.zeros((len(some), 1 << BITS), np.float32)
        for i, (at, value) in enumerate(some):
            out[i, at] = value
        return out

    families: dict[str, list[str]] = {}
    for lang in rows:
        families.setdefault(family_of(lang), []).append(lang)
    members = {name: [r for lang in langs for r in rows[lang][::len(langs)]] for name, langs in families.items()}
    duels, fitted = [], []
    for groups in (members, *({lang: rows[lang] for lang in langs} for langs in families.values())):
        for a, b in combinations(sorted(groups), 2):
            x = dense(groups[a] + groups[b])
            y = np.r_[np.ones(len(groups[a])), -np.ones(len(groups[b]))].astype(np.float32)
            duels.append((a, b))
            fitted.append(train_svm(x, y))
    weights = np.array([w for w, _ in fitted], np.float32).reshape(len(duels), 1 << BITS).T
    return Model(families, duels, np.ascontiguousarray(weights), np.array([b for _, b in fitted], np.float32))


def choose(names: list[str], duels: dict[tuple[str, str], np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The winner of all duels between ``names`` for each of ``n`` texts, and how sure its
    weakest duel is (0 to 1). Equal numbers of wins are decided by the sum of margins."""
    if len(names) == 1:
        return np.zeros(n, int), np.ones(n)
    wins, weakest = np.zeros((n, len(names))), np.full((n, len(names)), np.inf)
    for i, j in combinations(range(len(names)), 2):
        m = duels[names[i], names[j]]
        for k, side in ((i, m), (j, -m)):
            wins[:, k] += (side > 0) + np.tanh(side) / (4 * len(names))
            weakest[:, k] = np.minimum(weakest[:, k], side)
    best = wins.argmax(axis=1)
    return best, 1 / (1 + np.exp(-3 * weakest[np.arange(n), best]))


def predict(docs: DataFrame, model: Model | None, extra: list[Column] | None = None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``, read from ``text`` alone.

    ``und`` with score 0 stands for a null text, one without any letter, and for all
    rows if there is no model. Repeated rows are answered each; other columns are
    ignored unless ``extra`` carries them along, under other names than these.
    """
    inputs = docs.select("doc_id", "text", *(extra or []))
    schema = inputs.drop("text").schema.add("lang_pred", "string").add("score", "double")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one weight column for each pair of languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for big in parts(batches):
            for at in range(0, len(big), 512):
                batch = big.slice(at, 512)
                text = batch.column("text")
                lettered = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                pred, score = np.full(len(batch), UNDETERMINED, object), np.zeros(len(batch))
                if fitted is not None and lettered.any():
                    some = np.flatnonzero(lettered)
                    margins = features(text.take(pa.array(some))) @ fitted.weights + fitted.biases
                    duels = {d: margins[:, k] for k, d in enumerate(fitted.duels)}
                    names = sorted(fitted.families)
                    family, sure = choose(names, duels, len(some))
                    for k, name in enumerate(names):
                        langs = sorted(fitted.families[name])
                        own = np.flatnonzero(family == k)
                        best, within = choose(langs, {d: m[own] for d, m in duels.items()}, len(own))
                        pred[some[own]] = np.array(langs, object)[best]
                        score[some[own]] = sure[own] * within
                kept = [batch.column(n) for n in schema.names[:-2]]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(pred, pa.string()), pa.array(score)], names=schema.names)

    return inputs.mapInArrow(run, schema)
