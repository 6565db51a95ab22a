"""Running a function over whole texts in Arrow batches."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from keelson.session import fresh_path

CHUNK = 512  # rows whose results are held at a time


def free_name(docs: DataFrame, name: str) -> str:
    """The name, lengthened until no column has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a column of unique numbers, and its name; written once, so that the numbers stay."""
    key, path = free_name(docs, "row_number"), fresh_path(docs.sparkSession, "numbered")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path), key


def map_texts(docs: DataFrame, fn, schema: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Kept columns plus the tuple fn(text bytes) per row; null text is empty."""
    return map_text_lists(docs, lambda texts: [fn(t) for t in texts], schema, keep)


def map_text_lists(docs: DataFrame, fn, schema: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """As map_texts, for functions that turn a list of texts into a list of tuples at once."""
    fields = StructType.fromDDL(schema)
    hidden = free_name(docs, "_text")
    names, types = fields.names, [to_arrow_type(f.dataType) for f in fields]

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                found = fn(part.column(hidden).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in keep] + [pa.array(x, t) for x, t in zip(zip(*found), types)], names=[*keep, *names])

    source = docs.select(*keep, F.coalesce("text", F.lit("")).cast("binary").alias(hidden))
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return source.mapInArrow(run, f"{kept}, {schema}")
