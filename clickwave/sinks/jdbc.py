"""Appending rows to a database table through Spark's JDBC writer.

Spark binds values as statement parameters, so text such as ``it's`` is
stored exactly and never spliced into SQL. Each partition uses one
connection and sends rows in batches of ``batch_size``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
) -> None:
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url=url, table=table, mode="append", properties=props)
