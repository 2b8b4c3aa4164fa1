"""Writing each partition of a DataFrame through one connection.

The caller supplies ``connect``, a picklable factory run on the executor that
returns a client with ``write(rows)``, ``close()`` and ``abort()``. Each
partition opens one client, sends its rows in chunks, and closes it, or aborts
it if the partition fails, so the number of
connections is the number of partitions rather than the number of rows.
Stores should treat writes as upserts keyed by the row, since a retried
task writes its partition again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import Any, Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class PartitionClient(Protocol):
    def write(self, rows: list[dict[str, Any]]) -> None: ...

    def close(self) -> None: ...

    def abort(self) -> None: ...


def _chunks(rows: Iterable[Any], size: int) -> Iterator[list[dict[str, Any]]]:
    chunk: list[dict[str, Any]] = []
    for row in rows:
        chunk.append(row.asDict())
        if len(chunk) >= size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def write_partitions(df: DataFrame, connect: Callable[[], PartitionClient], chunk_size: int = 500) -> None:
    """Send every row of ``df`` through one client per partition."""

    def per_partition(rows: Iterable[Any]) -> None:
        client = None
        try:
            for chunk in _chunks(rows, chunk_size):
                if client is None:
                    client = connect()
                client.write(chunk)
        except BaseException:
            if client is not None:
                client.abort()
            raise
        if client is not None:
            client.close()

    df.foreachPartition(per_partition)


class JsonFileStore:
    """A file-backed store in a shared folder.

    Each partition writes one JSON-lines file named after ``prefix`` and its
    partition id, and publishes it by renaming a temporary file when the
    client closes: readers never see a partial file, and a retried or
    speculative task replaces the file of its partition instead of adding a
    second copy. The folder may be a local or mounted path or a URI of a file
    system Arrow can reach (``s3://``, ``gs://``, ``hdfs://``).
    """

    def __init__(self, folder: str, prefix: str = "part"):
        self.prefix = prefix
        if folder.startswith("file:"):
            folder = "/" + folder[len("file:"):].lstrip("/")
        elif folder.startswith("s3a://"):
            folder = "s3://" + folder[len("s3a://"):]
        self.folder = folder.rstrip("/")

    def __call__(self) -> JsonFileStore._Client:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        partition = ctx.partitionId() if ctx is not None else 0
        return JsonFileStore._Client(self.folder, f"{self.prefix}-{partition:05d}")

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """All rows stored so far."""
        try:
            return spark.read.schema(schema).json(self.folder)
        except AnalysisException as error:  # nothing stored yet
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)

    class _Client:
        def __init__(self, folder: str, name: str):
            from pyarrow import fs as pafs

            if "://" in folder:
                self._fs, root = pafs.FileSystem.from_uri(folder)
            else:
                self._fs, root = pafs.LocalFileSystem(), folder
            self._fs.create_dir(root, recursive=True)
            self._final = f"{root}/{name}.json"
            self._tmp = f"{root}/.{name}-{uuid.uuid4().hex}.tmp"
            self._out = self._fs.open_output_stream(self._tmp)

        def write(self, rows: list[dict[str, Any]]) -> None:
            data = "".join(json.dumps(row, ensure_ascii=False, default=str) + "\n" for row in rows)
            self._out.write(data.encode("utf-8"))

        def abort(self) -> None:
            """Discard what was written, after a failure."""
            self._out.close()
            self._fs.delete_file(self._tmp)

        def close(self) -> None:
            self._out.close()
            self._fs.move(self._tmp, self._final)
