"""Quality rules that vote, weighed by how reliable each one turns out to be.

Every rule looks for one kind of fault. It votes to reject a text that has it and
abstains otherwise. Nobody says which texts are good: expectation-maximisation finds
the share of good texts, the share of each kind of fault and how often every rule
votes on each of them, so that the votes of the whole corpus are likeliest. All it
is told is that a rule rejects few good texts. A text is kept if its posterior
probability of being good reaches one half, so a false alarm of a rule that has
proved unreliable does not reject it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import map_texts
from paddock.llm.words import U, Words, mix, split_words, window_hashes, window_starts, word_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters")
MIN_WORDS = 50
#: The largest share of good texts that a rule may reject by mistake.
FALSE_ALARMS = 0.01
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_LETTER = _CAPITAL | np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))


def _repeated(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each value, how many equal ones come before it in its text's sorted order, and how many there are in all."""
    key = values ^ mix(owner.astype(U) + U(1))
    order = np.argsort(key, kind="stable")
    new = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]])) if len(key) else np.zeros(0, np.int64)
    size = np.diff(np.append(new, len(key)))
    out = np.empty((2, len(key)), np.int64)
    out[0, order] = np.arange(len(key)) - np.repeat(new, size)
    out[1, order] = np.repeat(size, size)
    return out


def count_texts(texts: pa.Array) -> list[pa.Array]:
    """The numbers named in ``COUNTS`` for each text."""
    w = split_words(texts)

    def total(mask: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[at])

    inside = np.zeros(len(w.data) + 1, np.int8)
    inside[w.start] += 1
    inside[w.end] -= 1
    word_chars = total((np.cumsum(inside[:-1], dtype=np.int8) > 0) & (w.data & 0xC0 != 0x80), w.text_at)

    breaks = np.flatnonzero(w.data == 10)
    begin = np.unique(np.concatenate([w.text_at[:-1], breaks + 1]))
    begin = begin[begin < len(w.data)]
    end = np.minimum(np.append(begin[1:], len(w.data)), np.append(breaks, len(w.data))[np.searchsorted(breaks, begin)])
    worded = np.searchsorted(w.start, end) > np.searchsorted(w.start, begin)
    begin, end = begin[worded], end[worded]
    owner = np.searchsorted(w.text_at, begin, "right") - 1
    lines = np.bincount(owner, minlength=len(texts))
    again = np.bincount(owner[_repeated(word_hashes(Words(w.data, w.text_at, begin, end, w.first)), owner)[0] > 0], minlength=len(texts))

    at, owner = window_starts(w.first, 3)
    step = np.zeros(len(w.start) + 1, np.int64)
    common = at[_repeated(window_hashes(word_hashes(w), 3)[at], owner)[1] > 1]
    step[common] += 1
    step[common + 3] -= 1
    repeats = total(np.cumsum(step[:-1]) > 0, w.first)
    found = (
        np.diff(w.first), word_chars, total(_SYMBOL[w.data], w.text_at), again, repeats, lines,
        total(_CAPITAL[w.data], w.text_at), total(_LETTER[w.data], w.text_at),
    )
    return [pa.array(x.astype(np.int64)) for x in found]


def measure(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The struct ``row`` of each document and the counts that the rules look at; a null text has no words."""
    return map_texts(docs, count_texts, ", ".join(f"{c} long" for c in COUNTS), text_col, keep)


def rules() -> dict[str, Column]:
    """Whether each rule votes to reject; a rule abstains where its count says nothing, as in a text without letters."""
    words, long = F.nullif(F.col("n_words"), F.lit(0)), F.col("word_chars") / F.nullif(F.col("n_words"), F.lit(0))
    found = {
        "many_symbols": F.col("n_symbols") / words >= 0.1,
        "repeated_words": F.col("n_repeat_words") / words >= 0.3,
        "repeated_lines": F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0)) >= 0.3,
        "many_capitals": F.col("n_capitals") / F.nullif(F.col("n_letters"), F.lit(0)) >= 0.4,
        "unusual_word_length": F.abs(long - 6) >= 4.0,
        "very_short": F.col("n_words") <= MIN_WORDS / 2,
    }
    return {name: F.coalesce(vote, F.lit(False)) for name, vote in found.items()}


def fit_rules(votes: np.ndarray, weight: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The posterior probability of a good text for each pattern of votes.

    ``votes`` has a row of zeros and ones for each combination seen and ``weight``
    the number of texts with it. Texts are good or have one main fault, a kind for
    each rule, which that rule finds more often than not; other rules may find it too.
    """
    votes, k = votes.astype(float), votes.shape[1]
    own = np.diag_indices(k)
    rate, low, high = np.full((k + 1, k), 0.1), np.full((k + 1, k), 0.001), np.full((k + 1, k), 0.999)
    rate[0], high[0] = FALSE_ALARMS, FALSE_ALARMS
    rate[1:][own], low[1:][own] = 0.9, 0.5
    share = np.append(0.8, np.full(k, 0.2 / k))
    for _ in range(rounds):
        fits = np.log(share) + votes @ np.log(rate).T + (1 - votes) @ np.log1p(-rate).T
        posterior = np.exp(fits - fits.max(axis=1, keepdims=True))
        posterior /= posterior.sum(axis=1, keepdims=True)
        texts = (weight[:, None] * posterior).T
        share = (texts.sum(axis=1) + 1) / (weight.sum() + k + 1)
        rate = np.clip((texts @ votes + 0.1) / (texts.sum(axis=1)[:, None] + 1), low, high)
    return posterior[:, 0]


def judge(measured: DataFrame, taught: DataFrame | None = None) -> DataFrame:
    """Add ``base_failed``, ``good`` (the posterior probability) and ``kept`` to measured documents.

    The votes of all documents are counted by pattern; there are at most 2 to the
    power of the number of rules. They are counted in ``taught``, where that is
    given: the same documents measured without the columns to carry along. A text of under 50 words, or with over half of
    its words in repeated three-word runs, fails whatever the rules say.
    """
    votes = rules()
    code = sum((v.cast("int") * 2**i for i, v in enumerate(votes.values())), F.lit(0))
    seen = (taught or measured).select(code.alias("code")).groupBy("code").count().collect()
    posterior = np.full(2 ** len(votes), 0.5)
    if seen:
        codes = np.array([r["code"] for r in seen])
        posterior[codes] = fit_rules(codes[:, None] >> np.arange(len(votes)) & 1, np.array([float(r["count"]) for r in seen]))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    good = F.element_at(F.lit([float(p) for p in posterior]), code + 1)
    return measured.withColumns({"base_failed": failed, "good": good}).withColumn("kept", ~F.col("base_failed") & (F.col("good") >= 0.5))
