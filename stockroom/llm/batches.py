"""Shared pieces of the text operators: bounded Arrow batches, folds and stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from stockroom.session import new_work_dir

CHUNK_BYTES = 4 << 20


def pieces(batches: Iterable[pa.RecordBatch], column: str,
           chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into pieces holding about ``chunk_bytes`` of ``column``.

    A piece has at least one row, so a single very long text is one piece.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // chunk_bytes
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(int(start), int(end - start))


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a piece as Python strings; null reads as empty."""
    return batch.column(column).fill_null("").to_pylist()


def fold(id_col: str, folds: int) -> Column:
    """Stable fold number of a row: crc32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def bounded_sample(rows: DataFrame, label_col: str, id_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label at most, chosen by a hash of the id.

    Labels with fewer rows are taken whole. Which rows are chosen depends only on
    ids and label counts, so a rerun fits the same model.
    """
    shares = {r[0]: min(1.0, per_label / r[1]) for r in
              rows.filter(F.col(label_col).isNotNull()).groupBy(label_col).count().collect()}
    if not shares:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col(label_col)]
    place = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("sample")), F.lit(1 << 20))
    return rows.filter(place < share * (1 << 20))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    What follows starts from files that every executor can reach, so a lost
    executor costs no recomputation of the steps before.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
