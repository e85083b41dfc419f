"""Frequent phrases of a corpus, mined with sorted occurrence relations.

The relation of phrases of k words holds where each of them occurs. Two phrases at
neighbouring places of one piece of text overlap in all but a word, so merging the
sorted relation with itself, one place on, gives the phrases of k + 1 words. These
are counted as groups, and only the occurrences of frequent groups are stored for
the next length. The texts themselves are the relation of single words.

Only counts are shuffled, as blocks: one row holds the groups of one bucket that a
task found in a million neighbouring places, and the task that gets a bucket adds its
blocks up. Most groups are rare, so a table with a row for each would be as long as the
texts, and too long for the memory of a task with a large part of them. The occurrences learn which groups are frequent from a
bitmap of bounded size. Its false hits cost time but change nothing: no phrase is
more frequent than its parts, so the next count drops what should not be there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paddock.llm.tables import pieces, stored
from paddock.llm.words import U, Words, mix, split_words, word_hashes

MOST_WORDS = 4
LEAST_COUNT = 30
#: A phrase goes if a longer one covers this share of its occurrences, in percent.
COVERED_PERCENT = 80
PER_LANGUAGE = 2000
#: Most bits of the bitmap of frequent phrases (32 MB); it has 16 for each phrase up to there.
FILTER_BITS = 1 << 28
#: Neighbouring places that a task counts at once, and buckets that the groups are dealt to.
PLACES_AT_ONCE, BUCKETS = 1 << 20, 4096
#: The best phrases of a language are picked from ever fewer groups of phrases, so no task sorts them all.
PICKING_GROUPS = (1024, 16, 1)

_CUTS, _BETWEEN = (np.isin(np.arange(256), np.frombuffer(b, np.uint8)) for b in (b".,;:!?\n\v\f\r", b".,;:!?\n\v\f\r \t"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _read(b: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """The lower-case words of some texts, their ids, and the words that the next word follows in the same piece.

    An id is a fingerprint of the word and its language.
    """
    w = split_words(b.column("text"), _BETWEEN)
    langs = b.column("lang").dictionary_encode()
    seeds = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in langs.dictionary.to_pylist()], U)
    cuts = np.concatenate([[0], np.cumsum(_CUTS[w.data])])
    w, owner = w._replace(data=_LOWER[w.data]), w.owner()
    ids = mix(word_hashes(w) ^ seeds[langs.indices.to_numpy()[owner]]) if len(owner) else np.zeros(0, U)
    return w, ids, np.flatnonzero((cuts[w.start[1:]] == cuts[w.end[:-1]]) & (owner[1:] == owner[:-1]))


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of one of each of the values, and how often each occurs."""
    order = np.argsort(values)
    new = np.flatnonzero(np.concatenate([[True], values[order][1:] != values[order][:-1]])) if len(values) else np.zeros(0, np.int64)
    return order[new], np.diff(np.append(new, len(values)))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in pieces(batches):
        w, ids, _ = _read(b)
        one, n = _distinct(ids)
        words = [w.data[i:j].tobytes() for i, j in zip(w.start[one], w.end[one], strict=True)]
        langs = b.column("lang").take(pa.array(w.owner()[one]))
        yield pa.RecordBatch.from_arrays([_long(ids[one]), langs, pa.array(words, pa.binary()).cast(pa.string()), pa.array(n)], ["id", "lang", "phrase", "n"])


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The id of the phrase that two overlapping ones make."""
    return mix(left) ^ right


def _sums(ids: np.ndarray, left: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each group once, ordered by its id, with the sum of its counts (one for each entry if there are none)."""
    order = np.argsort(ids)
    by_id, by_left = ids[order], left[order]
    new, other = by_id[1:] != by_id[:-1], by_left[1:] != by_left[:-1]
    if (other & ~new).any():
        # Different groups of one id come apart by their left side.
        order = np.lexsort((left, ids))
        by_id, by_left = ids[order], left[order]
        new = (by_id[1:] != by_id[:-1]) | (by_left[1:] != by_left[:-1])
    first = np.flatnonzero(np.concatenate([[True], new]))
    return by_id[first], by_left[first], np.diff(np.append(first, len(ids))) if n is None else np.add.reduceat(n[order], first)


def _bytes(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The values as binary, one for each pair of neighbouring ``ends``."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((8 * ends).astype(np.int32)), pa.py_buffer(values)])


def _block(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    left, right = (np.concatenate(side) for side in zip(*found, strict=True))
    ids, left, n = _sums(_pair(left, right), left)
    bucket = (ids >> U(64 - BUCKETS.bit_length() + 1)).astype(np.int32)
    ends = np.flatnonzero(np.diff(bucket, prepend=-1, append=BUCKETS))
    return pa.RecordBatch.from_arrays([pa.array(bucket[ends[:-1]]), *[_bytes(x, ends) for x in (ids, left, n)]], ["bucket", "ids", "left", "n"])


def _blocks(found: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Count overlapping phrases, given as their left and right sides, a row for each bucket."""
    waiting, places = [], 0
    for left, right in found:
        waiting.append((left, right))
        places += len(left)
        if places >= PLACES_AT_ONCE:
            yield _block(waiting)
            waiting, places = [], 0
    if places:
        yield _block(waiting)


def _add_blocks(least: int):
    """The groups found ``least`` times or more, from blocks in the order of their buckets."""

    def added(blocks: list[tuple]) -> pa.RecordBatch:
        ids, left, n = _sums(*(np.frombuffer(b"".join(side), kind) for side, kind in zip(zip(*blocks, strict=True), (U, U, np.int64), strict=True)))
        ids, left, n = (x[n >= least] for x in (ids, left, n))
        return pa.RecordBatch.from_arrays([_long(ids), _long(left), _long(mix(left) ^ ids), pa.array(n)], ["id", "left", "right", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*[c.to_pylist() for c in b.columns], strict=True))
        for _, blocks in groupby(rows, key=lambda row: row[0]):
            yield added([row[1:] for row in blocks])

    return run


def _count_pairs(marked: Marked):
    """Count the pairs of frequent words: no other pair can be frequent."""

    def pairs(b: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        _, ids, at = _read(b)
        known = marked(ids)
        at = at[known[at] & known[at + 1]]
        return ids[at], ids[at + 1]

    return lambda batches: _blocks(map(pairs, pieces(batches)))


class Marked:
    """Which phrases are frequent, as a bitmap of their ids that every task gets a copy of."""

    def __init__(self, phrases: DataFrame, most_bits: int = FILTER_BITS) -> None:
        self.bits = min(most_bits, 1 << max(16, (16 * phrases.count()).bit_length()))
        place = F.col("id").bitwiseAND(self.bits - 1)
        set_bits = phrases.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(id & 63 as int))")).alias("word"))
        found, words = set_bits.toArrow(), np.zeros(self.bits // 64, np.int64)
        words[found.column("at").to_numpy()] = found.column("word").to_numpy()
        self.words = phrases.sparkSession.sparkContext.broadcast(words.view(U))

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        place = ids & U(self.bits - 1)
        return (self.words.value[(place >> U(6)).astype(np.int64)] >> (place & U(63))) & U(1) == 1


def _places(row: np.ndarray, at: np.ndarray, ids: np.ndarray, rows: int) -> pa.RecordBatch:
    ends = pa.array(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(at.astype(np.int32))), pa.ListArray.from_arrays(ends, _long(ids))], ["at", "ids"])


def _place_pairs(marked: Marked):
    """The places of frequent pairs of words, one row for a few texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            _, ids, at = _read(b)
            pair = _pair(ids[at], ids[at + 1])
            kept = marked(pair)
            yield _places(np.zeros(kept.sum(), np.int64), at[kept], pair[kept], 1)

    return run


def _merge(b: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring places of a relation: their row, the first place, and the phrases at both."""
    at, ids = b.column("at").flatten().to_numpy(), b.column("ids").flatten().to_numpy().view(U)
    row = np.repeat(np.arange(b.num_rows), b.column("at").value_lengths().to_numpy())
    next_to = np.flatnonzero((np.diff(at) == 1) & (np.diff(row) == 0))
    return row[next_to], at[next_to], ids[next_to], ids[next_to + 1]


def _count_longer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _blocks(_merge(b)[2:] for b in batches)


def _place_longer(marked: Marked):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            row, at, left, right = _merge(b)
            ids = _pair(left, right)
            kept = marked(ids)
            yield _places(row[kept], at[kept], ids[kept], b.num_rows)

    return run


def _frequent(counts: DataFrame, shorter: DataFrame, least: int) -> DataFrame:
    """The frequent groups of ``counts`` (blocks of ``ids``, ``left``, ``n``) as phrases.

    ``left`` and ``right`` are the phrase without its last and without its first
    word, both frequent themselves. ``heads[k-1]`` and ``tails[k-1]`` count the
    two parts that a cut after k words makes.
    """
    dealt = counts.repartition("bucket").sortWithinPartitions("bucket")
    groups = stored(dealt.mapInArrow(_add_blocks(least), "id long, left long, right long, n long"), "groups")
    left = shorter.select(F.col("id").alias("left"), "lang", "phrase", F.array_append("heads", F.col("n")).alias("heads"))
    right = shorter.select(F.col("id").alias("right"), "last", F.array_prepend("tails", F.col("n")).alias("tails"))
    named = groups.join(left, "left").join(right, "right")
    return stored(named.select("id", "left", "right", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "n", "heads", "tails"), "phrases")


def _score(phrases: DataFrame) -> DataFrame:
    """Split each phrase at the cut with the lowest score, the first of several: ``l``, ``r``, ``score``."""

    def cut(left: Column, k: Column) -> Column:
        right = F.get("tails", k)
        score = F.call_function("div", F.col("n").cast("decimal(20,0)") * 2_000_000, (left + right).cast("decimal(20,0)"))
        return F.struct(score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    return phrases.withColumn("cut", F.array_min(F.transform("heads", cut))).select("id", "lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")


def _best(scored: DataFrame, most: int) -> DataFrame:
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for groups in PICKING_GROUPS:
        part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(groups))).orderBy(*order)
        scored = scored.withColumn("rank", F.row_number().over(part).cast("long")).where(F.col("rank") <= most)
    return scored


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT, words: int = MOST_WORDS,
    covered: int = COVERED_PERCENT, per_language: int = PER_LANGUAGE,
) -> DataFrame:
    """The phrases of 2 to ``words`` words that belong together most, for each language.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, its count ``a``, the counts ``l``
    and ``r`` of the two parts it is cut into, ``n`` (all words of the language) and
    ``score``: 2,000,000 a / (l + r), rounded down. Of all cuts the one with the
    lowest score counts. Phrases stay within pieces of text between punctuation or
    line ends, occur ``least`` times or more, and go if a longer frequent phrase
    covers ``covered`` percent of their occurrences. A to Z count as lower case. A
    null text is empty and a null language is ``und``. Words are told apart by 64-bit
    fingerprints, which would only mix up two words in about 10^10 different ones.
    """
    texts = docs.select(F.col(f"`{text_col}`").cast("string").alias("text"), F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"))
    counted = texts.mapInArrow(_count_words, "id long, lang string, phrase string, n long").groupBy("id", "lang", "phrase").agg(F.sum("n").alias("n"))
    counted = stored(counted, "words")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    none = F.array().cast("array<long>")
    found = [counted.where(F.col("n") >= least).select("id", "lang", "phrase", F.col("phrase").alias("last"), "n", none.alias("heads"), none.alias("tails"))]
    counts, relation = "bucket int, ids binary, left binary, n binary", "at array<int>, ids array<long>"
    found.append(_frequent(texts.mapInArrow(_count_pairs(Marked(found[0])), counts), found[0], least))
    places = None
    while len(found) < words:
        marked = Marked(found[-1])
        places = stored(places.mapInArrow(_place_longer(marked), relation) if places else texts.mapInArrow(_place_pairs(marked), relation), "places")
        found.append(_frequent(places.mapInArrow(_count_longer, counts), found[-1], least))

    scored = []
    for phrases, longer in zip(found[1:], [*found[2:], None], strict=True):
        rows = _score(phrases)
        if longer is not None:
            # A phrase of two more words never covers more than the one of one more word inside it.
            most = longer.select(F.explode(F.array("left", "right")).alias("id"), "n").groupBy("id").agg(F.max("n").alias("most"))
            rows = rows.join(most, "id", "left").where(~F.coalesce(100 * F.col("most") >= covered * F.col("a"), F.lit(False)))
        scored.append(rows.select("lang", "phrase", "a", "l", "r", "score"))
    every = scored[0]
    for rows in scored[1:]:
        every = every.unionByName(rows)
    return _best(stored(every, "scored"), per_language).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
