"""Document rows on their way through the operators.

A missing text counts as empty. A missing ``doc_id`` counts as the smallest
id. Rows are told apart by id and by a hash of their text, so rows that share
an id but not a text keep their own results, and equal rows get equal ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwave.workspace import new_run_folder

NO_ID = -(2**63)
#: Documents handed to Python at once: small enough that long texts fit in memory.
BATCH_ROWS = 2000


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def bound_batches(spark: SparkSession) -> None:
    """Keep the session's Arrow batches small enough for long texts."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting, "10000")) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def saved(table: DataFrame, job: str) -> DataFrame:
    """Write ``table`` to the shared work folder and read it back.

    Later steps then start from files that every executor can reach, and
    nothing before them runs a second time.
    """
    spark = table.sparkSession
    folder = new_run_folder(spark, job)
    table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)


def sent(spark: SparkSession, value: object) -> Callable[[], object]:
    """Send an object of this package to all tasks; the result is called there, once a task.

    It travels with its code, so executors need not have the package.
    """
    shared = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(shared.value)


def keyed(docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """``document`` (the kept columns), ``id``, ``version`` and ``text`` of every row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in (keep or docs.columns)]).alias("document"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        F.hash(text).alias("version"),
        text.alias("text"),
    )


def restored_id(column: str = "id") -> F.Column:
    """The ``doc_id`` that an ``id`` of :func:`keyed` stands for."""
    return F.when(F.col(column) != NO_ID, F.col(column))


def bound(value: F.Column, use: Callable[[F.Column], F.Column]) -> F.Column:
    """``use(value)``, with ``value`` computed once for each row however often it is used.

    An expression inside a function over an array would else be computed again for every element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def with_marks(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Join per-document results back to :func:`keyed` rows; rows without any keep nulls."""
    return rows.join(marks, ["id", "version"], "left")


def annotate(
    docs: DataFrame,
    reader: Callable[[], Callable[[list[bytes]], Sequence[Sequence]]],
    fields: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add what a Python function finds in each text, one row per document.

    ``reader()`` runs once per task and returns a function from a batch of
    UTF-8 texts to one sequence for each of ``fields``.
    """
    bound_batches(docs.sparkSession)
    rows = keyed(docs, keep).select("document", F.col("text").cast("binary").alias("text"))
    results = T.StructType.fromDDL(fields)
    schema = T.StructType([rows.schema["document"], *results])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, read = to_arrow_schema(results), reader()
        for batch in batches:
            if not len(batch):
                continue
            found = read(batch.column(1).to_pylist())
            columns = [pa.array(values, field.type) for values, field in zip(found, arrow)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["document", *arrow.names])

    return rows.mapInArrow(run, schema)
