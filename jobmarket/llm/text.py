"""Words of a text as column expressions, and texts in blocks of bounded size for Python tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
ONE_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def words(text: Column) -> Column:
    """The words of a text, in order; none for NULL. White space is ASCII white space only."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def without_spaces(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, "")


def word_lists(text: bytes, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, in order, in lists that cover about ``size`` bytes each."""
    start = 0
    while start < len(text):
        space = ONE_SPACE.search(text, start + size)
        stop = space.start() if space else len(text)
        yield text[start:stop].split()
        start = stop


def blocks(batch: pa.RecordBatch, column: str, limit: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive slices of about ``limit`` bytes of ``column``, one row at least,
    so that what Python builds from a slice stays small."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
