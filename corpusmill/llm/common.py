"""What the operators of this package share: reading, saving and row-wise Python work over Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from corpusmill.session import new_work_dir, ship_package
from corpusmill.sources.tables import table_path

SPACED_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """The same rows read back from a table in shared storage: computed once, with no lineage before it."""
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_order(df: DataFrame, name: str) -> DataFrame:
    """Append a number that rises in the order in which the rows of a table were written, file after file."""
    try:
        part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
        return df.select("*", (F.shiftleft(part, 40) + F.col("_metadata.row_index")).alias(name))
    except AnalysisException:  # not read from files: the order of the rows at hand
        return df.withColumn(name, F.monotonically_increasing_id())


def with_text_columns(df: DataFrame, text: str, columns: str, start: Callable[[], Callable[[str | None], tuple]]) -> DataFrame:
    """Append columns computed in Python from one text column, one text at a time.

    ``start`` runs once per task and returns the function that turns a text
    (or null) into a tuple of the new ``columns`` (a DDL string).  Input
    columns of the same names are replaced.
    """
    new = T.StructType.fromDDL(columns)
    df = df.drop(*(c for c in new.names if c != text))
    schema = T.StructType([*(f for f in df.schema.fields), *new.fields])
    types = [f.type for f in to_arrow_schema(new)]
    at = df.columns.index(text)
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            rows = [compute(value.as_py()) for value in batch.column(at)]
            made = [pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [[]] * len(types), types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=schema.names)

    return df.mapInArrow(run, schema)


def word_blocks(data: bytes, word: re.Pattern = SPACED_WORD, gap: re.Pattern = SPACE, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """All words of a text as lists, each from a piece of about ``size`` bytes that ends between two words."""
    at = 0
    while at < len(data):
        end = gap.search(data, at + size)
        end = end.start() if end else len(data)
        yield word.findall(data, at, end)
        at = end


def bucket_of(value: Column, splits: list) -> Column:
    """How many of the ascending ``splits`` are at most ``value``, by binary search; null counts as the least value."""
    if not splits:
        return F.lit(0)
    steps = [1 << k for k in range(len(splits).bit_length() - 1, -1, -1)]
    table = F.array(*map(F.lit, splits))
    return F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0),
        lambda found, step: F.when(F.get(table, found + step - 1) <= value, found + step).otherwise(found),
    )


def hash_remainder(doc_id: Column, modulus: int) -> Column:
    """Fold of a document: CRC-32 of its id written as text, modulo ``modulus`` (a null id counts as empty)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus
