"""Intermediate tables in the shared work folder, and batches cut to a size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.zones import new_run_root

#: Bytes of text that a task works on at a time; a longer single text is worked on alone.
PIECE_BYTES = 2 << 20
#: The same where every text is worked on by itself, so that a larger batch has no use.
TEXT_BYTES = 1 << 19


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The copy cuts the lineage, so a lost executor costs only the tasks it ran,
    and gives later joins real sizes to plan with.
    """
    path = new_run_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pieces(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that column ``text`` holds at most ``limit`` bytes each, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def map_texts(
    docs: DataFrame, work: Callable[[pa.Array], list[pa.Array]], fields: str, text_col: str = "text", keep: Sequence[str] | None = None
) -> DataFrame:
    """Compute columns from the texts of ``docs``: the struct ``row`` of the columns in ``keep`` (all by default), then ``fields``.

    ``work`` gets the texts of some rows, nulls included, and returns one array
    for each field. Keeping the input columns in a struct leaves their names free.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)]).alias("row"), F.col(f"`{text_col}`").cast("string").alias("text")
    )
    schema = T.StructType([rows.schema["row"], *T._parse_datatype_string(fields).fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, limit=TEXT_BYTES):
            yield pa.RecordBatch.from_arrays([b.column("row"), *work(b.column("text"))], schema.names)

    return rows.mapInArrow(run, schema)
