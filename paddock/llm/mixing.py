"""Mix documents so that the tokens of each domain reach target weights, without hard domain labels.

A classifier fitted to a labelled table gives each document a probability for
every domain, so one document counts in part towards several. Each document then
gets a rate: how often it should occur. Projected gradient steps change the rates
until the expected tokens of every domain match the targets, as least squares. Each
domain is measured by the tokens it has itself, so a rare one counts like any other.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import map_texts, stored
from paddock.llm.text_classifier import fit, indicators, margins, training_texts
from paddock.llm.words import split_words

#: Target weights for the domains that ``label_domains`` tells apart; toxic text is not wanted at all.
CLEAN_FIRST = {"clean": 0.98, "poor": 0.02, "toxic": 0.0}
STEPS = 40


def label_domains(labels: DataFrame) -> DataFrame:
    """Name a domain for each labelled document: toxic, else poor (quality 0), else clean."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain"))


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The struct ``row`` of each document, its ``tokens`` (words) and ``posterior``, a probability for each domain."""
    known = labelled.select(F.col("doc_id").alias("id"), F.array_position(F.lit(domains), F.col("domain")).cast("int").alias("label"))
    x, label = training_texts(docs, known.where("label > 0"), id_col, text_col)
    models = [fit(x, (label == i + 1).astype(int)) for i in range(len(domains))]

    def posterior(texts: pa.Array) -> list[pa.Array]:
        found = indicators(texts)
        p = np.stack([m.probability(margins(m, *found, len(texts))) for m in models], 1) + 1e-9
        p /= p.sum(axis=1, keepdims=True)
        ends = np.arange(len(texts) + 1, dtype=np.int32) * len(models)
        return [pa.array(np.diff(split_words(texts).first)), pa.ListArray.from_arrays(pa.array(ends), pa.array(p.ravel()))]

    return map_texts(docs, posterior, "tokens long, posterior array<double>", text_col, keep)


def _dot(p: Column, by: np.ndarray) -> Column:
    return sum((p[i] * float(x) for i, x in enumerate(by)), F.lit(0.0))


def fit_rates(table: DataFrame, targets: Mapping[str, float], most: float, never_drop: str | None) -> Column:
    """The rate of each row of ``table`` (``tokens``, ``posterior``), as a column.

    The total is set so that the domain ``never_drop`` (or else the corpus)
    keeps the tokens it has. Documents that belong to that domain more likely
    than not have a rate of at least one; no rate exceeds ``most``. Documents that
    belong more likely than not to a domain with target 0 have rate 0.
    """
    p, k = F.col("posterior"), len(targets)
    weights = np.array([float(w) for w in targets.values()]) / sum(targets.values())
    held = list(targets).index(never_drop) if never_drop else None
    low = F.when(p[held] >= 0.5, 1.0).otherwise(0.0) if never_drop else F.lit(0.0)
    high = F.lit(float(most))
    for i in np.flatnonzero(weights == 0):
        high = F.when(p[int(i)] >= 0.5, 0.0).otherwise(high)
    rate, last = F.least(F.lit(1.0), high), None
    for _ in range(STEPS):
        at = table.select("tokens", "posterior", rate.alias("r"))
        sums = [F.sum(r * F.col("tokens") * p[i]) for r in (F.col("r"), F.lit(1.0)) for i in range(k)]
        now, own = np.array([x or 0.0 for x in at.agg(*[c.alias(f"c{i}") for i, c in enumerate(sums)]).first()]).reshape(2, k)
        goal = weights * (own[held] / max(weights[held], 1e-9) if never_drop else own.sum())
        unit = np.maximum(own, 1e-9)
        step = (now - goal) / unit
        if np.abs(step).max() <= 1e-3 or (last is not None and (np.abs(now - last) / unit).max() <= 1e-4) or not own.sum():
            break
        rate, last = F.least(F.greatest(rate - _dot(p, step), low), high), now
    return rate


def mix(
    docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], most: float = 4.0, never_drop: str | None = None,
    id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None,
) -> DataFrame:
    """Give every document a ``rate`` and a whole number of ``copies`` whose expected value is the rate.

    Returns the struct ``row`` (the columns in ``keep``, all by default), ``tokens``,
    ``posterior`` (in the order of ``targets``), ``rate`` and ``copies``. The
    fraction of a rate is rounded up or down by a hash of the id, so reruns agree.
    ``labelled`` has ``doc_id`` and ``domain``; labels outside the targets are not
    used. A null text has no tokens; its posterior is that of an empty text.
    """
    found = stored(domain_posteriors(docs, labelled, list(targets), id_col, text_col, keep), "posteriors")
    rate = fit_rates(found, targets, most, never_drop)
    draw = F.pmod(F.xxhash64(F.col("row").getField(id_col)), F.lit(1 << 30)) / float(1 << 30)
    return found.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + draw))
