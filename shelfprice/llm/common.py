"""Helpers shared by the text operators: staged tables, running numbers and batch streams."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfprice.settings import new_run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` in `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared folder and read it back, so that later steps neither
    recompute it nor depend on executors that held its shuffle files."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, key: str, order: list[str], number: str, slices: int = 512) -> DataFrame:
    """Add `number`: a running number from 0 within each `key`.

    Rows of a key are numbered in `slices` separate groups, chosen by a hash of the
    `order` columns, and shifted by the sizes of the groups before. A key that holds
    most of the rows is thereby spread over many tasks.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (
        sliced.groupBy(key, "_slice").agg(F.count("*").alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    within = F.row_number().over(Window.partitionBy(key, "_slice").orderBy(*order))
    return (
        sliced.withColumn("_at", within - 1)
        .join(sizes, [key, "_slice"])
        .withColumn(number, F.col("_before") + F.col("_at"))
        .drop("_slice", "_at", "_before")
    )


SIEVE_WORDS = 1 << 18  # of 64 bits, so a sieve never has more than 4 MB


def sifted(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose `key` may be in `keys` and those whose is not.

    All tasks get the bits that the hashes of `keys` set, so only the first part, with a few rows too many,
    has to be shuffled for a join. The more keys there are, the more rows are in it; it never misses one.
    """
    def marked(df: DataFrame) -> DataFrame:
        place = F.xxhash64(key)
        return df.withColumn("_word", F.pmod(F.shiftright(place, 6), F.lit(SIEVE_WORDS))).withColumn(
            "_bit", F.expr(f"shiftleft(1L, cast(pmod(xxhash64({key}), 64) as int))"))

    sieve = staged(marked(keys.select(key)).groupBy("_word").agg(F.bit_or("_bit").alias("_bits")), "sieve")
    inside = F.coalesce(F.col("_bits").bitwiseAND(F.col("_bit")) != 0, F.lit(False))
    found = marked(rows).join(F.broadcast(sieve), "_word", "left")
    return tuple(found.where(part).drop("_word", "_bit", "_bits") for part in (inside, ~inside))


def identified_documents(documents: DataFrame) -> DataFrame:
    """Each row of `documents` as `document`, with all its columns, and `row`, which tells it from others: its
    doc_id and a checksum of its text. Rows with an id come first in the order of `row`; only repeated ones share it.

    Nothing is written, so a filter takes no room for a copy of the texts. It reads `documents` more than once instead.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.unhex(F.sha2("text", 256)).alias("checksum"))
    return documents.select(F.struct("*").alias("document"), row.alias("row"))


BATCH_BYTES = 4_000_000


def map_texts(documents: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """`work` on the Arrow batches of `documents`, each of about BATCH_BYTES or a single longer row.

    By default Spark puts up to 10,000 rows in a batch, however long their texts are, and needs several times its
    size outside the heap to hand it over. The session keeps the setting, as Spark reads it when the result is used.
    """
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return documents.mapInArrow(releasing(work), schema)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut the batches of a partition into slices of about `limit` bytes of `column`;
    a longer text makes a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for first, end in zip(cuts, cuts[1:]):
            if end > first:
                yield batch.slice(first, end - first)
        release_memory()


def release_memory() -> None:
    """Give memory that is no longer used back to the system, Arrow's and, with glibc, that of the C heap."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """`work` on the batches of a partition, followed by a release of the memory it took. Spark uses
    a worker again for later tasks, and else it would keep the most that any of them needed."""

    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        gc.collect()
        release_memory()

    return run
