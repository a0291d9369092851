"""Small pieces of the record batches that Spark hands to the page and workbook decoders."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Tasks receive this module by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Pages or files that are decoded together.
ROWS_TOGETHER = 32


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS_TOGETHER``.

    A decoded page takes many times the memory of its text, and a session's own batches may hold
    10,000 pages, so decoding those whole would let a worker grow with its input.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_TOGETHER):
            yield batch.slice(start, ROWS_TOGETHER)
