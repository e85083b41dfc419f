"""Near-duplicate documents by weighted MinHash signatures made of hashed darts.

A text is the multiset of its five-word runs (a text of fewer words is one run).
Picture a strip for every different run, as wide as its count. Darts fall on all
strips at one density, at places fixed by the run's fingerprint, and each carries
a height and a coordinate. The lowest dart of every coordinate is the signature:
two texts agree in a coordinate with a probability equal to their weighted
Jaccard similarity, and a text needs only as many darts as fill the coordinates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import components
from paddock.llm.tables import pieces, stored
from paddock.llm.words import U, mix, split_words, span_hashes, window_hashes, window_starts, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COORDINATES = 256
BAND_ROWS = 8
#: Darts thrown for each coordinate at least; e^-7 of the coordinates stay empty, and their bands are left out.
DARTS = 7
#: The most texts of a bucket, on each side, that one task compares with each other.
TILE = 512

_HEIGHTS = np.concatenate([[0.0, 0.25, 1.0], np.arange(2.0, COORDINATES * DARTS + 2, 2)])
_STEPS = np.unique(np.diff(_HEIGHTS))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every five-word run of each text as a fingerprint that also counts its repeats, and the text it is in.

    The n-th occurrence of a run in a text gets the n-th fingerprint of that run,
    so the multisets of two texts overlap exactly where these values do.
    """
    w = split_words(texts)
    hashes = word_hashes(w)
    at, owner = window_starts(w.first, SHINGLE_WORDS)
    runs = window_hashes(hashes, SHINGLE_WORDS)[at]
    short = np.flatnonzero((np.diff(w.first) > 0) & (np.diff(w.first) < SHINGLE_WORDS))
    runs = np.concatenate([runs, span_hashes(hashes, w.first[short], w.first[short + 1])])
    owner = np.concatenate([owner, short])
    key = runs ^ mix(owner.astype(U) + U(1))
    order = np.argsort(key, kind="stable")
    new = np.ones(len(key), bool)
    new[1:] = key[order][1:] != key[order][:-1]
    nth = np.arange(len(key)) - np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    return mix(runs[order] + nth.astype(U) * U(0xA0761D6478BD642F)), owner[order]


def _darts_in(cells: np.ndarray, width: np.ndarray) -> np.ndarray:
    """How many darts each cell holds: Poisson numbers with mean ``width``, drawn by the cell's fingerprint."""
    draw, count = (cells >> U(11)).astype(float) * 2.0**-53, np.zeros(len(cells), np.int64)
    for step in _STEPS:
        mass, cumulated = np.exp(-step), []
        for n in range(1, 40):
            cumulated.append(mass + (cumulated[-1] if cumulated else 0))
            mass *= step / n
        own = width == step
        count[own] = np.searchsorted(cumulated, draw[own], "right")
    return count


def signatures(units: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """The height of the lowest dart in each coordinate of each text; infinite where there is none."""
    lowest = np.full(texts * COORDINATES, np.inf)
    weight = np.bincount(owner, minlength=texts)
    levels = np.searchsorted(_HEIGHTS, DARTS * COORDINATES / np.maximum(weight, 1))
    levels = np.clip(levels, 1, len(_HEIGHTS) - 1)[owner]
    for part in np.array_split(np.arange(len(units)), 1 + int(levels.sum()) // 100_000):
        n = levels[part]
        level = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        cells = mix(np.repeat(units[part], n) + (level + 1).astype(U) * U(0xE7037ED1A0B428DB))
        width = _HEIGHTS[level + 1] - _HEIGHTS[level]
        count = _darts_in(cells, width)
        cell = np.repeat(np.arange(len(cells)), count)
        nth = np.arange(len(cell)) - np.repeat(np.cumsum(count) - count, count)
        dart = mix(cells[cell] + (nth + 1).astype(U) * U(0x8EBC6AF09C88C6E3))
        height = _HEIGHTS[level[cell]] + width[cell] * ((dart >> U(11)).astype(float) * 2.0**-53)
        coordinate = (dart % U(COORDINATES)).astype(np.int64)
        np.minimum.at(lowest, np.repeat(owner[part], n)[cell] * COORDINATES + coordinate, height)
    return lowest.reshape(texts, COORDINATES)


def bands(texts: pa.Array) -> pa.Array:
    """For each text a list of bucket keys, one for each band of coordinates (none without words)."""
    units, owner = shingles(texts)
    lowest = signatures(units, owner, len(texts)).reshape(len(texts), -1, BAND_ROWS)
    count = lowest.shape[1]
    keys = np.repeat(mix(np.arange(1, count + 1, dtype=U))[None, :], len(texts), 0)
    for row in range(BAND_ROWS):
        keys = mix(keys ^ lowest[:, :, row].view(U))
    full = np.isfinite(lowest).all(axis=2)
    ends = np.concatenate([[0], np.cumsum(full.sum(axis=1))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[full].view(np.int64)))


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in pieces(batches):
        yield pa.RecordBatch.from_arrays([b.column("id"), b.column("doc_id"), bands(b.column("text"))], ["id", "doc_id", "bands"])


def _shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in pieces(batches):
        units, owner = shingles(b.column("text"))
        order = np.lexsort((units, owner))
        ends = np.searchsorted(owner[order], np.arange(b.num_rows + 1))
        held = [units[order[i:j]].tobytes() for i, j in zip(ends[:-1], ends[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(held, pa.binary())], ["id", "units"])


def _alike(threshold: float):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keep = []
            for x, y in zip(b.column("x"), b.column("y"), strict=True):
                u, v = np.frombuffer(x.as_buffer(), U), np.frombuffer(y.as_buffer(), U)
                merged = np.sort(np.concatenate([u, v]), kind="stable")
                both = np.count_nonzero(merged[1:] == merged[:-1])
                keep.append(both >= threshold * (len(u) + len(v) - both) - 1e-9)
            yield b.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return compare


def _sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The five-word runs of the wanted texts: ``id``, ``units``."""
    return stored(texts.join(wanted, "id", "left_semi").dropDuplicates(["id"]).mapInArrow(_shingle_sets, "id long, units binary"), "shingles")


def _central_pairs(members: DataFrame) -> DataFrame:
    """Each text of a bucket with the bucket's most central text.

    That is the text which shares the most places in buckets with others; in a
    family of edited copies it is the text they were made from.
    """
    central = stored(members.groupBy("id").agg(F.sum("n").alias("central")), "central")
    placed = stored(members.join(central, "id"), "placed")
    hubs = stored(placed.groupBy("bucket").agg(F.max(F.struct("central", -F.col("id"))).alias("top")), "hubs")
    starred = placed.select("bucket", "id").join(hubs.select("bucket", (-F.col("top.col2")).alias("b")), "bucket").where("id <> b")
    return starred.select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")).distinct()


def _similar(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose weighted Jaccard similarity, counted exactly, reaches the threshold."""
    sets = _sets(texts, stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared"))
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("units").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("units").alias("y")), "b"
    )
    return both.select("a", "b", "x", "y").mapInArrow(_alike(threshold), "a long, b long")


def _joining(threshold: float):
    """Links between asked texts and the others of a tile that join two classes; at most one for each text and class."""

    def run(group: pa.Table) -> pa.Table:
        ids, classes, asked = (group.column(c).to_numpy() for c in ("id", "class", "asked"))
        units = [np.frombuffer(x.as_buffer(), U) for x in group.column("units").combine_chunks()]
        size = np.array([len(u) for u in units])
        order = np.argsort(every := np.concatenate(units), kind="stable")
        code = np.empty(len(every), np.int64)
        code[order] = np.cumsum(np.diff(every[order], prepend=every[order[:1]]) != 0)
        at, held, links = np.cumsum(size) - size, np.zeros(len(every), bool), []
        classes, others = classes.copy(), np.flatnonzero(~asked)
        listed = np.concatenate([code[at[j] : at[j] + size[j]] for j in others]) if len(others) else code[:0]
        starts = np.cumsum(size[others]) - size[others]
        for i in np.flatnonzero(asked):
            if not len(others) or (classes[others] == classes[i]).all():
                continue
            mine = code[at[i] : at[i] + size[i]]
            held[mine] = True
            both = np.add.reduceat(held[listed], starts, dtype=np.int64)
            held[mine] = False
            like = others[(both >= threshold * (size[i] + size[others] - both) - 1e-9) & (classes[others] != classes[i])]
            for old, j in zip(*np.unique(classes[like], return_index=True), strict=True):
                links.append((ids[i], ids[like[j]]))
                classes[classes == old] = classes[i]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return run


def _open_links(members: DataFrame, found: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links that the most central text of a bucket has not shown.

    Only the texts outside a bucket's largest class are held against the others,
    tile by tile. Where the most central text has linked the whole bucket,
    nothing is left to do; a bucket of two texts never has anything left.
    """
    classed = members.where("n > 2").join(found, F.col("id") == F.col("node"), "left")
    classed = stored(classed.select("bucket", "id", F.coalesce("component", "id").alias("class")), "classed")
    sizes = classed.groupBy("bucket", "class").agg(F.count("*").alias("n"))
    split = sizes.groupBy("bucket").agg(F.max(F.struct("n", "class")).alias("top"), F.sum("n").alias("n")).where("n > top.n")
    split = stored(
        split.select("bucket", F.col("top.class").alias("main"), F.ceil((F.col("n") - F.col("top.n")) / TILE).alias("ones"), F.ceil(F.col("n") / TILE).alias("twos")),
        "split",
    )
    mixed = stored(classed.join(split, "bucket"), "mixed")
    tiles = lambda count: F.explode(F.sequence(F.lit(1).cast("long"), count))
    tile = lambda count: 1 + F.pmod(F.xxhash64("id"), F.col(count))
    asked = mixed.where(F.col("class") != F.col("main")).select("bucket", tile("ones").alias("one"), tiles(F.col("twos")).alias("two"), F.lit(True).alias("asked"), "id", "class")
    others = mixed.select("bucket", tiles(F.col("ones")).alias("one"), tile("twos").alias("two"), F.lit(False).alias("asked"), "id", "class")
    sets = _sets(texts, stored(mixed.select("id").distinct(), "compared"))
    return asked.unionByName(others).join(sets, "id").groupBy("bucket", "one", "two").applyInArrow(_joining(threshold), "a long, b long")


def near_duplicates(docs: DataFrame, threshold: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are equal or near copies: ``doc_id``, ``class_id``, ``kept``.

    A class is a connected component of links between texts whose five-word runs
    have a weighted Jaccard similarity of ``threshold`` or more; ``class_id`` is
    its smallest id and ``kept`` marks that document. Equal texts, empty ones
    included, are always one class. A null text is alone in its class. Rows with
    a null id come back with a null class and are kept. Rows that share an id are
    classed by their own texts. Texts are told apart by 64-bit fingerprints, which
    may mix up one pair among some billions of texts.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    named = texts.where("doc_id is not null and text is not null").select(F.xxhash64("text").alias("id"), "doc_id", "text")
    signed = stored(named.mapInArrow(_sign, "id long, doc_id long, bands array<long>"), "signed")
    firsts = stored(signed.groupBy("id").agg(F.min("doc_id").alias("doc_id")), "firsts")
    places = stored(signed.join(firsts, ["id", "doc_id"], "left_semi").select("id", F.explode("bands").alias("bucket")).distinct(), "places")
    shared = stored(places.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "shared")
    members = stored(places.join(shared, "bucket"), "members")
    links = stored(_similar(stored(_central_pairs(members), "pairs"), named, threshold), "links")
    found = components(links)
    known = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
    found = components(known.unionByName(_open_links(members, found, named, threshold)))
    node = firsts.join(found, F.col("id") == F.col("node"), "left").select("id", "doc_id", F.coalesce("component", "id").alias("component"))
    node = stored(node, "nodes")
    smallest = node.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    classes = stored(node.join(smallest, "component").select("id", "class_id"), "classes")
    grouped = signed.select("id", "doc_id").join(classes, "id").select("doc_id", "class_id")
    alone = texts.where("doc_id is null or text is null").select("doc_id", F.col("doc_id").alias("class_id"))
    return grouped.unionByName(alone).select("doc_id", "class_id", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)).alias("kept"))
