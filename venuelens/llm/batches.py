"""Arrow UDF helpers that bound working memory by bytes rather than by row count."""

from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from venuelens.llm.corpus import text_or_empty

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)
Kernel = Callable[[pa.Array], pa.Array]

_SLICE_BYTES = 1 << 20


def slices(batch: Rows, max_bytes: int) -> Iterator[Rows]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized row gets its own slice."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        midpoint = len(batch) // 2
        yield from slices(batch.slice(0, midpoint), max_bytes)
        yield from slices(batch.slice(midpoint), max_bytes)
    elif len(batch):
        yield batch


def map_slices(
    column: Column, kernel_factory: Callable[[], Kernel], result_type: str
) -> Column:
    """Apply a kernel, created once per task, to size-bounded slices of a column."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            yield from map(kernel, slices(batch, _SLICE_BYTES))

    return arrow_udf(apply_kernel, result_type)(column)


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def map_texts(
    func: Callable[[bytes], Any], result_type: str, column: str = "text"
) -> Column:
    """Apply a function to the bytes of each full text, treating null as empty."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array([func(text) for text in texts.to_pylist()], arrow_type)

    return map_slices(text_bytes(column), lambda: kernel, result_type)
