"""A linear text classifier on n-gram indicators scaled by log-count ratios, and quality scores made with it.

Which n-grams occur in a text, not how often, makes its features. Each feature is
scaled by the logarithm of how much likelier it is in texts of one label than of
the other (the naive Bayes part); a linear support vector machine is then fitted
to the scaled features by dual coordinate descent, and its margins are turned
into probabilities with a logistic curve.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import map_texts, stored
from paddock.llm.words import U, mix, split_words, window_hashes, window_starts, word_hashes

#: Indicator features: runs of three bytes, words and pairs of equal neighbours are hashed; 16 more tell how much of the text repeats.
HASHED = 1 << 16
FEATURES = 2 * HASHED + 16
#: Labelled documents that a classifier is fitted to, at most, and the most features that they have in all.
TRAINING_ROWS = 8000
TRAINING_FEATURES = 20_000_000


class Model(NamedTuple):
    weight: np.ndarray
    bias: float
    slope: float
    shift: float

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -500, 500)))


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The features that occur in each text, each once: the text's number and the feature's, in order.

    Memory follows the bytes of the texts, however many texts they are.
    """
    w = split_words(texts)
    n = len(texts)
    code = w.data[:-2].astype(np.uint32) | w.data[1:-1].astype(np.uint32) << 8 | w.data[2:].astype(np.uint32) << 16
    owner = np.repeat(np.arange(n), np.diff(w.text_at))
    same = owner[:-2] == owner[2:]
    letters = owner[:-2][same] * FEATURES + ((code[same] * np.uint32(2654435761)) >> np.uint32(16))
    hashes, owner = word_hashes(w), w.owner()
    words = owner * FEATURES + HASHED + (hashes >> U(48)).astype(np.int64)

    at, place = window_starts(w.first, 2)
    pairs = window_hashes(hashes, 2)[at] ^ mix(place.astype(U) + U(1))
    order = np.argsort(pairs)
    first = np.concatenate([[True], pairs[order][1:] != pairs[order][:-1]]) if len(pairs) else np.zeros(0, bool)
    fresh = np.bincount(place[order][first], minlength=n)
    count = np.bincount(place, minlength=n)
    level = np.where(count > 0, 15 - (15 * fresh) // np.maximum(count, 1), 0)
    repeats = np.repeat(np.arange(n) * FEATURES + 2 * HASHED, level + 1)
    repeats += np.arange(len(repeats)) - np.repeat(np.cumsum(level + 1) - level - 1, level + 1)
    found = np.sort(np.concatenate([letters, words, repeats]))
    found = found[np.diff(found, prepend=-1) > 0]
    return found // FEATURES, found % FEATURES


def _fit_margin(x: list[np.ndarray], y: np.ndarray, ratio: np.ndarray, passes: int, cost: float) -> tuple[np.ndarray, float]:
    """Weights of a hinge-loss linear model, by coordinate descent on its dual."""
    values = [ratio[i] / np.sqrt(max(1, len(i))) for i in x]
    square = np.array([v @ v + 1 for v in values])
    weight, bias, alpha, rng = np.zeros(len(ratio)), 0.0, np.zeros(len(y)), np.random.default_rng(7)
    bound = cost * np.where(y > 0, 0.5 / max(1e-9, np.mean(y > 0)), 0.5 / max(1e-9, np.mean(y < 0)))
    for _ in range(passes):
        for i in rng.permutation(len(y)):
            gradient = y[i] * (weight[x[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - gradient / square[i], 0.0), bound[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                weight[x[i]] += step * values[i]
                bias += step
                alpha[i] = new
    return weight * ratio, bias


def margins(model: Model, text: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
    size = np.bincount(text, minlength=n)
    return np.bincount(text, weights=model.weight[feature], minlength=n) / np.sqrt(np.maximum(size, 1)) + model.bias


def fit(x: list[np.ndarray], label: np.ndarray, passes: int = 12, cost: float = 1.0) -> Model:
    """Fit a model to texts, given as lists of their features, with labels 0 and 1.

    A fifth of the texts is set aside for the logistic curve. With one label only
    (or no text at all) every text gets the share of label 1, or one half.
    """
    if len(label) == 0 or label.min() == label.max():
        share = np.clip(label.mean() if len(label) else 0.5, 0.01, 0.99)
        return Model(np.zeros(FEATURES), 0.0, 0.0, float(np.log(share / (1 - share))))
    aside = np.arange(len(label)) % 5 == 4
    if len(set(label[aside])) < 2 or len(set(label[~aside])) < 2:
        aside[:] = False
    fitted = np.flatnonzero(~aside)
    counts = []
    for value in (1, 0):
        chosen = [x[i] for i in fitted if label[i] == value]
        counts.append(1 + np.bincount(np.concatenate(chosen), minlength=FEATURES))
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    ratio[np.add(*counts) == 2] = 0
    weight, bias = _fit_margin([x[i] for i in fitted], np.where(label[fitted] == 1, 1.0, -1.0), ratio, passes, cost)
    model = Model(weight, bias, 1.0, 0.0)
    rows = np.flatnonzero(aside) if aside.any() else fitted
    margin = margins(model, np.repeat(np.arange(len(rows)), [len(x[i]) for i in rows]), np.concatenate([x[i] for i in rows]), len(rows))
    slope, shift, scale = 1.0, 0.0, max(1e-6, np.abs(margin).mean())
    for _ in range(2000):
        wrong = model._replace(slope=slope / scale, shift=shift).probability(margin) - label[rows]
        slope, shift = slope - 0.5 * ((wrong * margin).mean() / scale + 1e-4 * slope), shift - 0.5 * wrong.mean()
    return Model(weight, bias, max(0.0, slope) / scale, shift)


def training_texts(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, rows: int = TRAINING_ROWS, features: int = TRAINING_FEATURES
) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and labels of at most ``rows`` labelled documents with at most ``features`` features, chosen by a hash of their ids.

    ``labels`` has columns ``id`` and ``label``. The chosen ids are broadcast:
    there are never more of them than ``rows``.
    """
    chosen = labels.where("id is not null and label is not null").groupBy("id").agg(F.min("label").alias("label"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("id"), "id").limit(rows))
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id").select("label", F.xxhash64("id").alias("nth"), "id", "text")

    def listed(texts: pa.Array) -> list[pa.Array]:
        text, feature = indicators(texts)
        ends = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(feature.astype(np.int32)))]

    table = stored(map_texts(found, listed, "features array<int>", keep=["label", "nth", "id"]), "training")
    sizes = table.select("row.nth", F.size("features").alias("size")).orderBy("nth").toArrow()
    taken = int(np.searchsorted(np.cumsum(sizes.column("size").to_numpy()), features, "right"))
    if taken < sizes.num_rows:
        table = table.where(F.col("row.nth") < sizes.column("nth")[taken].as_py())
    table = table.orderBy("row.id").toArrow()
    lists = table.column("features").combine_chunks()
    ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
    label = np.array([r["label"] for r in table.column("row").to_pylist()])
    return [flat[i:j] for i, j in zip(ends[:-1], ends[1:], strict=True)], label


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document between 0 and 1 for how likely its quality label is 1.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score
    of one half on). ``labels`` has ``doc_id`` and ``quality``; held-out documents
    teach nothing. The score depends on the text alone; a null text counts as empty.
    """
    known = labels.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    model = fit(*training_texts(docs, known, id_col, text_col))

    def score(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(model.probability(margins(model, *indicators(texts), len(texts))))]

    scored = map_texts(docs, score, "score double", text_col, keep=[id_col]).select(F.col("row").getField(id_col).alias("doc_id"), "score")
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
