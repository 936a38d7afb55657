"""Arrow-batch helpers shared by the text operators.

Spark hands a task batches of up to ten thousand rows. Texts vary from nothing
to megabytes, so batches are cut again by their bytes before any array work:
memory per task then depends on the longest single text, not on the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Bytes of text handled at once in a task.
PART_BYTES = 4_000_000


def parts(batch: pa.RecordBatch, text: str, most: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``most`` bytes of text (or one row)."""
    lengths = batch.column(text).cast(pa.large_string())
    sizes = np.diff(np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset : lengths.offset + len(batch) + 1]) if len(batch) else []
    begin, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > most:
            yield batch.slice(begin, i - begin)
            begin, held = i, 0
        held += int(size) + 1
    if begin < len(batch):
        yield batch.slice(begin)


def set_aside(df: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """The table with all columns but the ``used`` ones under names of their own, and what undoes it.

    Operators that add columns can then work on a table whose owner has columns
    of the same names. The second result restores names and order, and keeps
    columns named in its further arguments.
    """
    own = {c: c if c in used else f"_own{i}_{c}" for i, c in enumerate(df.columns)}

    def restored(result: DataFrame, *added: str) -> DataFrame:
        return result.select(*[F.col(f"`{new}`").alias(c) for c, new in own.items() if c not in added], *added)

    return df.select(*[F.col(f"`{c}`").alias(new) for c, new in own.items()]), restored


def with_columns(
    df: DataFrame, text: str, added: T.StructType, compute: Callable[[pa.RecordBatch], list], most: int = PART_BYTES
) -> DataFrame:
    """Append the ``added`` columns, which ``compute`` derives from each run of rows.

    Runs have ``most`` bytes of text at most, or one row. An input column that
    shares its name with an added one is replaced.
    """
    taken = {f.name.lower() for f in added}
    kept = [f for f in df.schema if f.name.lower() not in taken]
    schema = T.StructType([*kept, *added])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, text, most):
                columns = [part.column(f.name) for f in kept]
                made = compute(part)
                columns += [x if isinstance(x, pa.Array) else pa.array(x, arrow.field(f.name).type) for f, x in zip(added, made, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.mapInArrow(run, schema)
