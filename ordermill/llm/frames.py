"""DataFrame helpers for adding result columns and processing text in Python workers."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import iter_group_spans, sizes_to_offsets
from ordermill.session import ship_library

# Bytes of text a task processes at a time. Intermediate arrays are roughly 20x this size.
CHUNK_BYTES = 4 << 20

type Batches = Iterator[pa.RecordBatch]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inlined in a lambda, it is evaluated per element."""
    return F.transform(F.array(value), body)[0]


def array_sum(values: Column) -> Column:
    """Sum an integer array as a long, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any with the same names.

    The struct is wrapped in a generator to block predicate pushdown, so a downstream filter on
    one of its fields does not evaluate it a second time.
    """
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_computed_fields(
    df: DataFrame,
    column: str,
    compute: Callable[[pa.Array], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each Arrow batch of ``column`` and add the results as columns."""
    ship_library(df.sparkSession)

    @F.arrow_udf(schema)
    def compute_fields(values: pa.Array) -> pa.Array:
        return pa.record_batch(compute(values)).to_struct_array()

    return with_struct_fields(df, compute_fields(column))


def map_chunks(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str, column: str = "text"
) -> DataFrame:
    """Apply ``func`` to each partition, in chunks holding a few megabytes of ``column``.

    Array columns are sized by element count. Values are never split, so an oversized value
    produces an oversized chunk.
    """
    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: func(_iter_chunks(batches, column)), schema)


def _iter_chunks(batches: Batches, column: str) -> Batches:
    # Workers are reused, so release memory the Arrow and C allocators retain from earlier tasks.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        sizes = length_func(values).fill_null(0).to_numpy()
        for start, end in iter_group_spans(sizes_to_offsets(sizes)[:-1] // CHUNK_BYTES):
            yield batch.slice(start, end - start)
