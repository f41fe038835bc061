"""Column expressions and batch slicing shared by the text jobs.

Words are runs of characters other than the ASCII white-space characters, so
the same text has the same words on every platform and in every language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(text_or_empty(text), SPACE + "+"), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, even where ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def unit_hash(*columns: Column) -> Column:
    """A repeatable number in [0, 1) drawn from the columns' values."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def text_slices(batches: Iterator[pa.RecordBatch], slice_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in slices that end with the row whose ``text`` takes them over ``slice_bytes``."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False))
        borders = np.flatnonzero(np.diff(size // slice_bytes)) + 1
        for begin, end in zip([0, *borders], [*borders, len(size)]):
            if end > begin:
                yield batch.slice(begin, end - begin)
