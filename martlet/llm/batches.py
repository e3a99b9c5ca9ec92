"""Run a function over Arrow batches of a DataFrame, and keep small tables shared."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from martlet.session import shared_root

BROADCAST_BYTES = 64 << 20


def with_batch_columns(df: DataFrame, added: str,
                       compute: Callable[[], Callable[[pa.RecordBatch], list]]) -> DataFrame:
    """Add columns computed in Python from each batch; all other columns pass through.

    ``added`` is a schema string such as ``"n_words long, kept boolean"``.
    ``compute()`` runs once per task and returns the function that maps a batch
    to one list (or Arrow array) per added column. An input column whose name
    equals an added one, in any case, is replaced.
    """
    fields = StructType.fromDDL(added).fields
    taken = {f.name.lower() for f in fields}
    kept = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in taken]
    names = [df.schema.fields[i].name for i in kept] + [f.name for f in fields]
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = compute()
        for batch in batches:
            made = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(each(batch), types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + made, names=names)

    return df.mapInArrow(run, StructType([df.schema.fields[i] for i in kept] + fields))


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes, a null as no bytes."""
    as_bytes = column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary())
    return [x or b"" for x in as_bytes.to_pylist()]


def stored(df: DataFrame) -> DataFrame:
    """Compute a table once and keep it in the shared folder, where it outlives lost executors."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a stored table for broadcast when its measured size allows it.

    Beyond ``BROADCAST_BYTES`` the table is returned as it is and joins shuffle.
    ``row_bytes`` is the most that one row takes. Counting is cheap only for
    stored or checkpointed tables, which is what this is for.
    """
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df
