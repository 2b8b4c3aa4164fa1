"""clickwave: web clickstream and text-stream analytics on Spark.

The package turns raw access-log records into classified, geo-located click
rows and keeps click counters, counts words over text tables and streams, and
filters streams against block lists. Every operator is a DataFrame to
DataFrame function, so one definition serves batch tables and streaming
queries alike.

Layout:
    functions/  column expressions (splitting, strict casts, times, IPv4)
    operators/  DataFrame transforms (log parsing, classification, geo index,
                metrics, words, block lists, cells)
    sources/    table, file, bus, socket and event-file readers
    sinks/      idempotent batch tables, counter tables, JDBC, per-partition
                writers, console previews
    streaming/  Structured Streaming jobs built from the operators
    plans/      runnable jobs over a folder of tables, one per product query
"""

UNKNOWN_REGION = "未知"


def _ship_code_with_tasks() -> None:
    """Send this package's functions to executors by value.

    Tasks that run Python (pandas UDFs, grouped state, partition writers)
    then work even where the package is not installed on the executors.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
