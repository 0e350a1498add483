"""Helpers for processing text in Python UDFs using Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def iter_batch_slices(values: pa.Array, target_size: int) -> Iterator[slice]:
    """Slice texts or lists into chunks of about ``target_size`` bytes or items to bound memory in vectorised code."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    end_offsets = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // target_size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(values)])
    )


def apply_text_udf(
    func_factory: Callable[[], Callable[[bytes], object]], data_type: str, text: Column
) -> Column:
    """Apply a function to the bytes of each text. ``func_factory`` is called once per task to create the function."""
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield pa.array([func(value.as_py()) for value in batch], arrow_type)

    return apply(text)
