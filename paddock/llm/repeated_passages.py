"""Removal of passages of 50 words or more that an earlier document already holds.

Every 50-word window has an anchor: its smallest fingerprint among the runs of
ten words inside it. Equal windows have equal anchors, so anchors seed the
matches. The neighbouring windows of one anchor form a segment, which reaches
from the anchor as far to both sides as that anchor decides. Documents are
joined on segments first: where a whole segment recurs, the match covers all of
its windows at once. Only where documents share an anchor but not the segment,
that is at the ends of a repeated passage, the match is extended window by
window. Overlapping matches then merge into the longest repeats.

No step pairs up the documents of a group: each segment and window only keeps
the smallest document id that holds it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.tables import pieces, stored
from paddock.llm.words import IS_SPACE, U, Words, mix, span_hashes, split_words, window_hashes, window_starts, word_hashes

PASSAGE_WORDS = 50
SEED_WORDS = 10


class Segments(NamedTuple):
    """Segment i belongs to text ``owner[i]`` and holds the ``count[i]`` windows from word ``start[i]`` on."""

    owner: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the first smallest value in each run of ``width`` values."""
    at, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = at[: len(at) - step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        span += step
    return at


def segments(w: Words, hashes: np.ndarray) -> Segments:
    window, owner = window_starts(w.first, PASSAGE_WORDS)
    if not len(window):
        return Segments(*(np.zeros(0, np.int64) for _ in range(3)), *(np.zeros(0, U) for _ in range(2)))
    seeds = window_hashes(hashes, SEED_WORDS)
    anchor = _lowest(seeds, PASSAGE_WORDS - SEED_WORDS + 1)[window]
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])]))
    count = np.diff(np.concatenate([new, [len(window)]]))
    start = window[new]
    content = span_hashes(hashes, start, start + count + PASSAGE_WORDS - 1)
    return Segments(owner[new], start, count, seeds[anchor[new]], mix(content + count.astype(U)))


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _find_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in pieces(batches):
        w = split_words(b.column("text"))
        s = segments(w, word_hashes(w))
        _, once = np.unique(s.content ^ mix(s.owner.astype(U) + U(1)), return_index=True)
        ids = b.column("id").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(ids[s.owner[once]]), _long(s.anchor[once]), _long(s.content[once])], ["id", "anchor", "content"])


def _listed(b: pa.RecordBatch, column: str) -> tuple[np.ndarray, pa.Array]:
    """The entries of a list column, each with a key of its row, in the order of their keys' rows."""
    lists = b.column(column)
    owner = np.repeat(np.arange(b.num_rows), np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
    return owner, lists.flatten()


def _look_up(s: Segments, owner: np.ndarray, content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each segment, whether its text lists its content, and the place in the list."""
    if not len(content):
        return np.zeros(len(s.owner), bool), np.zeros(len(s.owner), np.int64)
    listed = content.view(U) ^ mix(owner.astype(U) + U(1))
    order = np.argsort(listed)
    wanted = s.content ^ mix(s.owner.astype(U) + U(1))
    place = order[np.minimum(np.searchsorted(listed[order], wanted), len(order) - 1)]
    return listed[place] == wanted, place


def _extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the listed segments: ``id, content, place, window``."""
    for b in pieces(batches):
        w = split_words(b.column("text"))
        hashes = word_hashes(w)
        s = segments(w, hashes)
        owner, content = _listed(b, "contents")
        found = np.flatnonzero(_look_up(s, owner, content.to_numpy())[0])
        _, once = np.unique(s.content[found] ^ mix(s.owner[found].astype(U) + U(1)), return_index=True)
        found = found[once]
        count = s.count[found]
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        windows = window_hashes(hashes, PASSAGE_WORDS)[np.repeat(s.start[found], count) + place]
        ids = b.column("id").to_numpy()[np.repeat(s.owner[found], count)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), _long(np.repeat(s.content[found], count)), pa.array(place.astype(np.int32)), _long(windows)],
            ["id", "content", "place", "window"],
        )


def _kept_bytes(w: Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words with the one byte after each, all white space as blanks, and where each text begins."""
    step = np.zeros(len(w.data) + 2, np.int8)
    step[w.start[kept]] += 1
    step[w.end[kept] + 1] -= 1
    inside = np.cumsum(step[: len(w.data)], dtype=np.int8) > 0
    last = w.text_at[1:][(w.text_at[1:] > 0) & (w.text_at[1:] < len(w.data))]
    inside[last] &= np.isin(last, w.start[kept])
    at = np.concatenate([[0], np.cumsum(inside)])[w.text_at]
    return np.where(IS_SPACE[w.data], np.uint8(0x20), w.data)[inside], at


def _rest(w: Words, kept: np.ndarray) -> pa.Array:
    """Each text without its removed words and the white space that follows them."""
    step = np.zeros(len(w.data) + 1, np.int8)
    gone = np.flatnonzero(~kept)
    following = np.append(w.start, len(w.data))[gone + 1]
    step[w.start[gone]] += 1
    step[np.minimum(following, w.text_at[w.owner()[gone] + 1])] -= 1
    left = np.cumsum(step[:-1], dtype=np.int8) == 0
    at = np.concatenate([[0], np.cumsum(left)])[w.text_at]
    return pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(w.data[left])).cast(pa.string())


def _remove(with_text: bool, names: list[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            w = split_words(b.column("text"))
            s = segments(w, word_hashes(w))
            owner, listed = _listed(b, "matches")
            match, place = _look_up(s, owner, listed.field("content").to_numpy())
            mask = np.zeros(len(s.start), np.int64)
            if match.any():
                mask[match] = listed.field("mask").to_numpy()[place[match]]
            nth = np.arange(s.count.sum()) - np.repeat(np.cumsum(s.count) - s.count, s.count)
            window = np.repeat(s.start, s.count) + nth
            hit = window[(np.repeat(mask, s.count) >> nth) & 1 == 1]
            step = np.zeros(len(w.start) + 1, np.int64)
            step[hit] += 1
            step[hit + PASSAGE_WORDS] -= 1
            kept = np.cumsum(step[:-1]) == 0
            sums = np.concatenate([[0], np.cumsum(~kept)])
            removed = sums[w.first[1:]] - sums[w.first[:-1]]
            held, at = _kept_bytes(w, kept)
            digests = [hashlib.sha256(held[i:j].tobytes().rstrip(b" ")).hexdigest() for i, j in zip(at[:-1], at[1:], strict=True)]
            out = [b.column("row"), pa.array(np.diff(w.first)), pa.array(removed), pa.array(digests)]
            yield pa.RecordBatch.from_arrays(out + ([_rest(w, kept)] if with_text else []), names)

    return run


def _matches(texts: DataFrame) -> DataFrame:
    """For each document the segments found in an earlier one: ``id``, ``content`` and a bit for each window of it."""
    found = stored(texts.mapInArrow(_find_segments, "id long, anchor long, content long"), "segments")
    first = stored(found.groupBy("anchor", "content").agg(F.min("id").alias("first"), F.max("id").alias("last")), "contents")
    again = stored(first.where("last > first").select("content", "first"), "again")
    whole = found.join(again, "content").where("id > first").select("id", "content", F.lit(-1).cast("long").alias("mask"))

    varied = stored(first.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors")
    ends = stored(first.join(varied, "anchor").select(F.col("first").alias("id"), "content"), "ends")
    listed = ends.groupBy("id").agg(F.collect_list("content").alias("contents"))
    windows = stored(
        texts.join(listed, "id").select("id", "text", "contents").mapInArrow(_extend, "id long, content long, place int, window long"), "windows"
    )
    earliest = stored(windows.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("last > first"), "earliest")
    part = (
        windows.join(earliest, "window").where("id > first").groupBy("id", "content")
        .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("mask"))
    )
    return whole.unionByName(part)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True) -> DataFrame:
    """Remove each word inside a 50-word window that also starts in a document with a smaller id.

    Returns every row of ``docs``: the struct ``row`` of its other columns, then
    ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words joined by one
    blank) and, unless ``with_text`` is off, ``text`` without the removed words.
    Windows are judged on the given texts, not on what is left of them. A null
    text has no words and comes back empty; a document with a null id is neither
    searched nor changed. Rows that share an id never count as earlier than each
    other. Repeats within one document stay.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null and text is not null")
    matches = _matches(texts).groupBy("id").agg(F.collect_list(F.struct("content", "mask")).alias("matches"))
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")
    )
    schema = T.StructType(
        [rows.schema["row"], T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_sha256", T.StringType())]
        + ([T.StructField("text", T.StringType())] if with_text else [])
    )
    return rows.join(matches, "id", "left").select("row", "text", "matches").mapInArrow(_remove(with_text, schema.names), schema)
