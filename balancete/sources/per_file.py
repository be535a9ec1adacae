"""Apply a Python function to each file in a DataFrame, for work that has no built-in expression."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_files(
    files: DataFrame,
    func: Callable[..., Iterable[dict]],
    *,
    arguments: Sequence[str],
    keep: Sequence[str],
    returns: str,
    batch_rows: int = 8,
) -> DataFrame:
    """Call ``func`` with the ``arguments`` columns of each row, and return a row per yielded dict.

    The output has the ``keep`` columns followed by those in the ``returns`` schema. Missing input
    columns are passed as None, and columns that a dict omits are null. Results are emitted in
    batches of ``batch_rows``, so ``func`` can stream through a file of any size.
    """
    schema = StructType([*files.select(*keep).schema, *StructType.fromDDL(returns)])
    arrow_schema = to_arrow_schema(schema)

    def generate_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for file_row in batch.to_pylist():
                passthrough_values = {name: file_row[name] for name in keep}
                for result in func(*(file_row.get(name) for name in arguments)):
                    yield passthrough_values | result

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = generate_rows(batches)
        while rows := list(islice(output_rows, batch_rows)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    input_columns = [name for name in files.columns if name in (*keep, *arguments)]
    return files.select(*input_columns).mapInArrow(process_partition, schema)
