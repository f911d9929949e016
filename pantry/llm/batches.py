"""Arrow batches of texts, cut to a bounded size."""

from __future__ import annotations

import gc
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is a batch of its own.
TEXT_BYTES = 2_000_000


def small_batches(
    batches: Iterator[pa.RecordBatch], text: str = "text", most: int = TEXT_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices of about ``most`` bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
        begin = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > most:
                yield batch.slice(begin, i - begin)
                begin, held = i, 0
            held += size
        if begin < len(sizes):
            yield batch.slice(begin)


@contextmanager
def without_cycle_search() -> Iterator[None]:
    """Keeps Python from searching for unused cycles of objects, which takes a third of the
    time where millions of strings are made and no cycles. Also usable as a decorator."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()
