"""Run Python tasks on size-bounded Arrow batches, regardless of Spark's own batch size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from sys import getsizeof

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from balancete.llm.arrays import slice_by_weight, find_segment_indices, find_run_offsets

SLICE_BYTES = 2 << 20

# Output columns in schema order, as Arrow arrays, NumPy arrays or lists.
Columns = Sequence[Sequence]


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    output_schema: str | StructType,
    *,
    sized_by: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices of about ``slice_bytes`` and return the rows it yields.

    The ``sized_by`` column contains strings, lists, or an integer size for each row.
    """

    def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in slice_by_weight(
                _value_lengths(batch[sized_by]).fill_null(0).to_numpy(), slice_bytes
            ):
                yield batch[span]

    return _map_arrow_batches(df, slice_batches, func, output_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    output_schema: str,
    *,
    batch_rows: int,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by ``keys``, and return its output rows.

    Keys must be non-null integers, and the caller is responsible for bounding the group size.
    """

    def rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            offsets = find_run_offsets(*(buffer[key].to_numpy() for key in keys))
            start = 0
            while (
                group := find_segment_indices(offsets, start + batch_rows) + 1
            ) < len(offsets) - 1:
                yield buffer[start : offsets[group]]
                start = offsets[group]
            buffer = buffer[start:]
        if buffer is not None and len(buffer):
            yield buffer

    # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
    grouped = df.repartition(get_shuffle_partitions(df), *keys).sortWithinPartitions(
        *keys
    )
    return _map_arrow_batches(grouped, rebatch_by_group, func, output_schema)


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_schema: str,
) -> DataFrame:
    """Stream each partition through ``transform`` as tuples, for sequential processing."""

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        input_rows = (
            row for chunk in chunks for row in zip(*chunk.to_pydict().values())
        )
        buffer, buffer_bytes = [], 0
        for row in transform(input_rows):
            buffer.append(row)
            buffer_bytes += sum(map(_size_in_memory, row))
            if buffer_bytes >= SLICE_BYTES:
                yield list(zip(*buffer))
                buffer, buffer_bytes = [], 0
        if buffer:
            yield list(zip(*buffer))

    return _map_arrow_batches(
        df, lambda batches: [batches], process_partition, output_schema
    )


def add_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    func: Callable[..., Columns],
    added_ddl: str,
    keep: Sequence[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Append the columns ``func`` computes from slices of ``inputs``, sized by the first input.

    New columns follow the ``keep`` columns (default: all) and replace any with the same name. Spark
    cannot prune columns that pass through Python, so set ``keep`` when only a few are needed.
    """
    added_schema = StructType.fromDDL(added_ddl)
    replaced_names = {name.lower() for name in added_schema.names}
    passthrough = {
        f"column_{i}": name
        for i, name in enumerate(df.columns)
        if name.lower() not in replaced_names and (keep is None or name in keep)
    }
    input_names = [f"input_{i}" for i in range(len(inputs))]
    aliased = (
        df.select("*", *inputs)
        .toDF(*(f"column_{i}" for i in range(len(df.columns))), *input_names)
        .select(*passthrough, *input_names)
    )
    passthrough_fields = [
        StructField(name, aliased.schema[name].dataType) for name in passthrough
    ]

    def extend_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield [
            *(batch[name] for name in passthrough),
            *func(*(batch[name] for name in input_names)),
        ]

    schema = StructType([*passthrough_fields, *added_schema])
    extended = map_slices(
        aliased, extend_batch, schema, sized_by=input_names[0], slice_bytes=slice_bytes
    )
    return extended.toDF(*passthrough.values(), *added_schema.names)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _value_lengths(values: pa.Array) -> pa.Array:
    if pa.types.is_integer(values.type):
        return values
    return (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )(values)


def _size_in_memory(value: object) -> int:
    return sum(map(getsizeof, value)) if isinstance(value, list) else getsizeof(value)


def _map_arrow_batches(
    df: DataFrame, rebatch: Callable, func: Callable, output_schema: str | StructType
) -> DataFrame:
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches):
            for columns in func(chunk):
                yield pa.record_batch(list(columns), arrow_schema)

    return df.mapInArrow(process_partition, schema)
