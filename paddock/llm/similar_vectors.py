"""Near-duplicate embeddings: every vector compared with every other by cosine, in tiles.

All vectors are turned so that their first components vary most over the corpus
(principal component analysis). Two vectors are then compared a few components
at a time: the part not yet looked at can add no more than the product of both
remaining lengths, and the comparison stops once the threshold is out of reach.

Blocks of vectors are cut along the first component, and a task compares one block
with another, tile by tile. Blocks and tiles that lie too far apart along that
component aren't compared at all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import components
from paddock.llm.tables import stored

COSINE = 0.9
#: Bytes of vectors in a block, about: a task holds two blocks, and every vector is sent once for each block within reach.
BLOCK_BYTES = 16 << 20
#: Blocks at least, so that small tables keep several tasks busy.
BLOCKS = 4
#: Vectors of a block that are compared with as many others at a time.
TILE = 1024
_SLACK = 1e-9


def _vector_rows(kind: type):
    """``id`` and ``copy``, the vector's bytes as numbers of the given kind; nothing for unusable vectors."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for i, v in zip(b.column("id").to_pylist(), b.column("vector"), strict=True):
                x = v.values.to_numpy(zero_copy_only=False).astype(kind) if v.is_valid else np.zeros(0, kind)
                largest = np.abs(x).max(initial=0.0)
                if largest > 0 and np.isfinite(largest):
                    out.append((i, (x + kind(0)).tobytes()))
            ids, copies = zip(*out, strict=True) if out else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(copies, pa.binary())], ["id", "copy"])

    return run


def _unit(copies: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """The vectors as rows of doubles, scaled to length one."""
    x = np.frombuffer(b"".join(copies.to_pylist()), kind).reshape(len(copies), -1).astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, width: int, kind: type) -> np.ndarray:
    """The axes of all vectors of one width, scaled to length one; the one along which they vary most comes first."""

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for b in batches:
            if b.num_rows:
                x = _unit(b.column("copy"), kind)
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    sums = np.zeros((width, width))
    for row in vectors.select("copy").mapInArrow(products, "sums binary").toLocalIterator():
        sums += np.frombuffer(row["sums"]).reshape(width, width)
    return np.linalg.eigh(sums)[1][:, ::-1]


def near_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All rows i of ``a`` and j of ``b`` whose product comes within rounding of the threshold or above, and those products. Leading components come first."""
    width = a.shape[1]
    done = max(1, width // 4)
    rest_a, rest_b = (np.sqrt(np.maximum(0, (x[:, done:] ** 2).sum(1))) for x in (a, b))
    reach = a[:, :done] @ b[:, :done].T
    i, j = np.nonzero(reach + rest_a[:, None] * rest_b >= threshold - _SLACK)
    product = reach[i, j]
    while done < width and len(i):
        to = min(width, 2 * done)
        product = product + np.einsum("ij,ij->i", a[i, done:to], b[j, done:to])
        done = to
        rest = (np.sqrt(np.maximum(0, (x[:, done:] ** 2).sum(1))) for x in (a, b))
        likely = product + next(rest)[i] * next(rest)[j] >= threshold - _SLACK
        i, j, product = i[likely], j[likely], product[likely]
    return i, j, product


def _join(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root`` names one node for each component; the same after adding the links i-j."""
    while True:
        one, two = root[i], root[j]
        apart = one != two
        if not apart.any():
            return root
        i, j, one, two = i[apart], j[apart], one[apart], two[apart]
        np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
        while (root[root] != root).any():
            root = root[root]


def _compare(threshold: float, axes: np.ndarray, kind: type, reach: float):
    """For two blocks: how many vectors each is linked to, and one vector that it is connected with."""

    def run(blocks: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        unit, first = _unit(group.column("copy"), kind), group.column("first").to_numpy()
        x = unit @ axes
        order = np.lexsort((x[:, 0], ~first))
        x, unit, ids, copies = x[order], unit[order], group.column("id").to_numpy()[order], group.column("n").to_numpy()[order]
        size, cut = len(ids), int(first.sum())
        links, root = np.zeros(size, np.int64), np.arange(size)
        for at in range(0, cut, TILE):
            a = x[at : min(cut, at + TILE)]
            for to in range(at if blocks[0] == blocks[1] else cut, size, TILE):
                b = x[to : to + TILE]
                if max(a[0, 0], b[0, 0]) - min(a[-1, 0], b[-1, 0]) > reach:
                    continue
                i, j, product = near_pairs(a, b, threshold)
                i, j = i + at, j + to
                close = np.abs(product - threshold) <= _SLACK
                product[close] = np.einsum("ij,ij->i", unit[i[close]], unit[j[close]])
                linked = (product >= threshold) & (i < j)
                i, j = i[linked], j[linked]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                root = _join(root, i, j)
        linked = links > 0
        return pa.table({"id": ids[linked], "links": links[linked], "root": ids[root][linked]})

    return run


def _links(vectors: DataFrame, width: int, threshold: float, kind: type) -> DataFrame:
    """What comparing all blocks of the vectors of one width finds: ``id``, ``links``, ``root``."""
    axes = principal_axes(vectors, width, kind)

    def lead(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            leads = _unit(b.column("copy"), kind) @ axes[:, 0] if b.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(leads)], ["id", "n", "copy", "lead"])

    jitter = 1e-6
    placed = stored(
        vectors.select("id", "n", "copy").mapInArrow(lead, "id long, n long, copy binary, lead double")
        .withColumn("lead", F.col("lead") + jitter * F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / float(1 << 20)),
        "placed",
    )
    blocks = max(BLOCKS, round(placed.count() * width * np.dtype(kind).itemsize / BLOCK_BYTES))
    cuts = np.array(placed.approxQuantile("lead", [i / blocks for i in range(1, blocks)], 0.1 / blocks))
    reach = (2 - 2 * threshold) ** 0.5 + _SLACK
    ends, apart = np.array([-2.0, *cuts, 2.0]), reach + 2 * jitter
    first, last = np.searchsorted(cuts, ends[:-1] - apart, "left"), np.searchsorted(cuts, ends[1:] + apart, "right")
    block = F.size(F.filter(F.lit(cuts.tolist()), lambda c: c <= F.col("lead")))
    at = F.col("block") + 1
    others = F.sequence(F.element_at(F.lit(first.tolist()), at), F.element_at(F.lit(last.tolist()), at))
    sent = placed.withColumn("block", block).select("id", "n", "copy", "block", F.explode(others).alias("other"))
    pairs = sent.select(F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), (F.col("block") <= F.col("other")).alias("first"), "id", "n", "copy")
    return pairs.groupBy("one", "two").applyInArrow(_compare(threshold, axes, kind, reach), "id long, links long, root long")


def similar_vectors(vectors: DataFrame, threshold: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine reaches the threshold: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``n_links`` counts the other rows linked directly, equal vectors included;
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks that
    row. Vectors that are null or zero, hold a null, infinite or undefined
    component, or have no id link with nothing; neither do vectors of different
    lengths. Equal vectors are compared once, as one. Cosines are those of the
    given numbers in double precision. The work grows with the square of the number
    of vectors, except for those too far apart.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = rows.where("id is not null and vector is not null").where(~F.exists("vector", lambda x: x.isNull()))
    kind = np.float32 if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else np.float64
    known = stored(usable.mapInArrow(_vector_rows(kind), "id long, copy binary"), "vectors")
    distinct = stored(
        known.groupBy("copy").agg(F.min("id").alias("id"), F.count("*").alias("n")).withColumn("width", (F.length("copy") / np.dtype(kind).itemsize).cast("int")), "distinct",
    )
    links = None
    for width in sorted(r["width"] for r in distinct.select("width").distinct().collect()):
        found = _links(distinct.where(F.col("width") == width), width, threshold, kind)
        links = found if links is None else links.unionByName(found)
    if links is None:
        return rows.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = stored(links, "links")
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(links.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    classes = stored(
        distinct.select("id", "copy", "n").join(counted, "id", "left").join(joined, "id", "left")
        .select("copy", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")), "classes",
    )
    linked = known.join(classes, "copy").select("id", "n_links", "component_id")
    finite = F.exists("vector", lambda x: x != 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    alone = rows.where(F.col("id").isNull() | ~F.coalesce(finite, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")
    )
