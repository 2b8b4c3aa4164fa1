"""Write documents as token ids to ORC files, and read them back.

ORC packs the ids of a stripe as run-length encoded integers and keeps the
smallest and largest ``doc_id`` of every stripe and row group, with a Bloom
filter beside them. Readers can take stripes in parallel, and skip those that
cannot hold a wanted document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwave.llm.rows import bound_batches, documents, keyed, restored_id
from clickwave.llm.tokens import encoder, tokenizer_file, tokenizer_json
from clickwave.workspace import new_run_folder

ROWS = "id long, shard int, start_in_shard long, n_tokens int, ids array<int>"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2) -> None:
    """Write the ids of every text, with ``end_id`` after each, in ascending order of ``doc_id``.

    Files are numbered in that order, and so are rows within a file. A missing
    or empty text has the end id alone; a missing ``doc_id`` comes first. Rows
    that share an id stand side by side, ordered by a hash of their text. An
    empty table gives files without rows.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    definition = spark.sparkContext.broadcast(tokenizer_json(tokenizer))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, shard, start = encoder(definition.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            encoded = [ids_of(text) + end for text in batch.column(1).to_pylist()]
            sizes = np.array([len(ids) // 4 for ids in encoded], np.int64)
            ends = start + np.cumsum(sizes)
            offsets = np.concatenate([[0], ends - start]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(sizes), shard, np.int32)), pa.array(ends - sizes), pa.array(sizes.astype(np.int32)), ids],
                ["id", "shard", "start_in_shard", "n_tokens", "ids"],
            )
            start = int(ends[-1]) if len(ends) else start

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        keyed(docs, ["doc_id"]).select("id", F.col("text").cast("binary").alias("text"), "version")
        .repartitionByRange(parts, "id", "version").sortWithinPartitions("id", "version").select("id", "text")
        .mapInArrow(encode, ROWS)
        .write.option("orc.bloom.filter.columns", "id").option("compression", "zstd").orc(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``id, start, n_tokens, ids`` from token files; ``start`` counts the ids of all documents before."""
    rows = spark.read.schema(ROWS).orc(folder)
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shard_start"))
    return rows.join(F.broadcast(starts), "shard").select("id", (F.col("shard_start") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids")


def ids_checksum(values: pa.Array) -> list[int]:
    """Unsigned CRC-32 of each list of ids as little-endian unsigned 32-bit integers."""
    ids, ends = values.flatten().to_numpy(zero_copy_only=False).astype("<i4"), values.value_lengths().to_numpy().cumsum()
    return [zlib.crc32(ids[b - n : b].tobytes()) for b, n in zip(ends, values.value_lengths().to_pylist())]


def token_file_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files and describe what the files hold."""
    folder = new_run_folder(spark, "token-files")
    write_token_files(documents(spark, tables), folder, tokenizer_file())

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(ids_checksum(batch.column(3)), pa.int64())], ["id", "start", "n_tokens", "ids_crc32"]
            )

    read = read_token_files(spark, folder).mapInArrow(check, "id long, start long, n_tokens int, ids_crc32 long")
    return read.select(restored_id().alias("doc_id"), "start", F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32")
