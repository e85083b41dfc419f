"""Stretches of text that repeat themselves over and over, found with a dictionary of basic factors.

The dictionary names every run of 1, 2, 4, 8 ... words of a text: equal factors
have equal names. Inside a stretch of period p, a factor of at least p words
next occurs exactly p words further on. So for each factor length the places
whose next occurrence lies close by are grouped into progressions: neighbouring
places with the same step propose that step as a period, and the progression,
extended by one factor and one step, is the whole stretch. Every period is
proposed by the shortest factor that is no shorter than it; longer factors
propose it again, and those repeats are dropped.
"""

from __future__ import annotations

from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paddock.llm.tables import map_texts
from paddock.llm.words import U, Words, mix, span_hashes, split_words, word_hashes

LEAST_REPEATS = 4
LEAST_WORDS = 6


class Runs(NamedTuple):
    """Run i covers ``length[i]`` words of text ``owner[i]`` from word ``start[i]`` (counted over all texts) on."""

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def find_runs(w: Words, repeats: int = LEAST_REPEATS, least: int = LEAST_WORDS) -> Runs:
    """All maximal runs that hold their smallest period ``repeats`` times or more and have ``least`` words, in order of start, then period.

    A factor that occurs once in its text has no longer factor that occurs
    twice, so each length only looks at the places that the one before it left.
    """
    hashes, owner = word_hashes(w), w.owner()
    ends, at, size, found = w.first[1:], np.arange(len(hashes)), 1, []
    while len(at):
        at = at[at + size <= ends[owner[at]]]
        name = span_hashes(hashes, at, at + size) ^ mix(owner[at].astype(U) + U(1))
        order = np.argsort(name, kind="stable")
        again = name[order][1:] == name[order][:-1]
        step = np.zeros(len(at), np.int64)
        step[order[:-1][again]] = at[order[1:][again]] - at[order[:-1][again]]

        near = (2 * step > size) & (step <= size)
        place, period = at[near], step[near]
        new = np.flatnonzero((np.diff(place, prepend=-2) != 1) | (np.diff(period, prepend=0) != 0))
        last = np.append(new, len(place))[1:] - 1
        found.append((place[new], place[last] - place[new] + size + period[new], period[new]))

        recurs = np.zeros(len(at), bool)
        recurs[order[1:][again]] = recurs[order[:-1][again]] = True
        at, size = at[recurs], 2 * size
    start, length, period = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3))
    long = length >= np.maximum(least, repeats * period)
    order = np.lexsort((period[long], start[long]))
    start, length, period = start[long][order], length[long][order], period[long][order]
    return Runs(owner[start] if len(start) else start, start, length, period)


def _collapsed(w: Words, runs: Runs) -> list[bytes]:
    """The words of each text without the repeats inside its runs, joined by one blank."""
    step = np.zeros(len(w.start) + 1, np.int64)
    np.add.at(step, runs.start + runs.period, 1)
    np.add.at(step, runs.start + runs.length, -1)
    kept, changed = np.cumsum(step[:-1]) == 0, set(runs.owner.tolist())
    out = []
    for i in range(len(w.first) - 1):
        words = w.data[w.text_at[i] : w.text_at[i + 1]].tobytes().split()
        out.append(b" ".join(compress(words, kept[w.first[i] : w.first[i + 1]]) if i in changed else words))
    return out


def collapse_runs(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None, repeats: int = LEAST_REPEATS, least: int = LEAST_WORDS) -> DataFrame:
    """Find the periodic runs of every text and keep one period of each.

    Returns the struct ``row`` of the columns in ``keep`` (all by default),
    ``n_words``, ``runs`` (an array of ``start``, ``length`` and ``period`` in words,
    by start, then period) and ``collapsed``: the words joined by one blank, without
    those that some run holds after its first period. Words are separated by ASCII
    white space. A null or empty text has no words, no runs and an empty
    ``collapsed``. Each text is looked at on its own, so nothing is shuffled.
    """

    def work(texts: pa.Array) -> list[pa.Array]:
        w = split_words(texts)
        runs = find_runs(w, repeats, least)
        ends = np.searchsorted(runs.owner, np.arange(len(texts) + 1)).astype(np.int32)
        fields = {"start": runs.start - w.first[runs.owner], "length": runs.length, "period": runs.period}
        listed = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in fields.values()], list(fields))
        return [pa.array(np.diff(w.first)), pa.ListArray.from_arrays(pa.array(ends), listed), pa.array(_collapsed(w, runs), pa.binary()).cast(pa.string())]

    return map_texts(docs, work, "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string", text_col, keep)
