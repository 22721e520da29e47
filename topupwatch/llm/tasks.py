"""Helpers for running Python text processing in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Vectorised operations use tens of times their input size in memory, so limit the text per slice.
SLICE_BYTES = 1 << 20


class WorkerResource:
    """A resource initialised lazily, once per Python worker, from broadcast arguments."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return the resource, which is cached for as long as the worker retains the broadcast."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row_slice, texts)`` chunks of roughly ``slice_bytes`` bytes.

    Individual texts are never split. Nulls are replaced with empty strings.
    """
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // slice_bytes
    )
    boundaries = (np.flatnonzero(np.diff(slice_ids)) + 1).tolist()
    for start, stop in pairwise([0, *boundaries, len(texts)]):
        yield slice(start, stop), texts[start:stop].fill_null("")


def make_batch_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps an array of non-null texts to results."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                yield func(texts)

    return arrow_udf(apply, return_type)


def make_row_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` once per row with native Python values."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        results = [func(*(value.as_py() for value in row)) for row in zip(*columns)]
        return pa.array(results, arrow_type)

    return arrow_udf(apply, return_type)


def with_struct_fields(df: DataFrame, struct_col: Column, schema: str) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, replacing any of the same name."""
    return df.withColumns(
        {name: struct_col[name] for name in DataType.fromDDL(schema).names}
    )


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list."""
    return np.diff(lists.offsets.to_numpy()).astype(np.int64)
