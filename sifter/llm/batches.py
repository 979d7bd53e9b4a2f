"""Run Python over the texts of a DataFrame in Arrow batches, a few hundred rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

# Rows that are Python objects at the same time; whole Arrow batches would need far more memory.
STEP_ROWS = 256

Step = Callable[[list], tuple[Sequence[int] | None, dict[str, Sequence]]]


def annotate(
    df: DataFrame, keep: dict[str, str], text_col: str, outputs: str, start: Callable[[], Step], last: bool = False
) -> DataFrame:
    """New rows computed from the texts of ``df``.

    ``keep`` maps output names to columns of ``df`` that are passed on; ``outputs`` lists the
    computed columns as DDL. ``start`` is called once per task and returns a function that takes
    the texts of some rows and returns ``(rows, columns)``: for each output row the index of the
    input row it belongs to (None: one output per input row, in order), and the computed columns.
    With ``last``, the function is also called with None at the end of the task, for what it has
    held back; the indices then count over all rows of the task since its previous output.
    """
    computed = _parse_datatype_string(outputs)
    schema = StructType([StructField(n, df.schema[c].dataType) for n, c in keep.items()] + list(computed))
    arrow = to_arrow_schema(schema)
    names = list(keep)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step, held = start(), []

        def emit(result) -> Iterator[pa.RecordBatch]:
            rows, columns = result
            kept = [pa.concat_arrays([part[i] for part in held]) for i in range(len(names))] if held else []
            if rows is not None:
                kept = [column.take(pa.array(rows, pa.int64())) for column in kept]
            made = [pa.array(columns[f.name], arrow.field(f.name).type) for f in computed]
            held.clear()
            if made and len(made[0]):
                arrays = [a.cast(f.type) for a, f in zip([*kept, *made], arrow)]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

        for batch in batches:
            for at in range(0, batch.num_rows, STEP_ROWS):
                part = batch.slice(at, STEP_ROWS)
                held.append([part.column(i) for i in range(len(names))])
                if (result := step(part.column(len(names)).to_pylist())) is not None:
                    yield from emit(result)
        if last and held and (result := step(None)) is not None:
            yield from emit(result)

    columns = [F.col(c).alias(f"_{i}") for i, c in enumerate(keep.values())]
    return df.select(*columns, F.col(text_col).alias("_text")).mapInArrow(run, schema)
