"""Articles that the same visitors read.

Counting shared readers by pairing up the articles of every visitor would cost
the square of what a visitor reads, and a crawler reads everything. Here
articles are dealt into blocks, and a visitor's articles travel as one list per
block. Shared readers of two blocks are counted in memory, for many visitors at
once, and only the best related articles of each pair of blocks leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwave.operators.visitors import VISITOR, page_views
from clickwave.operators.weblog import ARTICLE_PAGE, url_type
from clickwave.workspace import new_run_folder

MOST_RELATED = 10
#: Articles in a block; a task holds the shared readers of two blocks.
BLOCK_ARTICLES = 1000
#: Pairs of articles counted at once; one visitor's lists may give a few more.
_AT_ONCE = 4_000_000

_PAIRS = "article_id int, related_id int, shared_readers long, readers long, related_readers long"


def _articles(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct articles of the lists, their numbers of readers, and the place of every element among them."""
    flat = lists.flatten()
    articles, first, places = np.unique(flat.field("article_id").to_numpy(), return_index=True, return_inverse=True)
    return articles, flat.field("readers").to_numpy()[first], places


def _shared(lists: pa.ListArray, others: pa.ListArray) -> np.ndarray:
    """Rows of article, related article, shared readers and both numbers of readers."""
    (articles, readers, places), (related, related_readers, other_places) = _articles(lists), _articles(others)
    lengths, other_lengths = lists.value_lengths().to_numpy(), others.value_lengths().to_numpy()
    # every element of a list meets the whole other list of the same visitor
    met = np.repeat(other_lengths, lengths)
    begins = np.repeat(np.cumsum(other_lengths) - other_lengths, lengths) - (np.cumsum(met) - met)
    meets = other_places[np.arange(met.sum()) + np.repeat(begins, met)]
    counts = np.bincount(np.repeat(places, met) * len(related) + meets, minlength=len(articles) * len(related))
    a, b = np.divmod(np.flatnonzero(counts), len(related))
    pairs = np.stack([articles[a], related[b], counts[counts > 0], readers[a], related_readers[b]])
    return pairs[:, pairs[0] != pairs[1]]


def _summed(parts: list[np.ndarray]) -> np.ndarray:
    pairs = np.concatenate(parts, axis=1)
    keys = (pairs[0] << 32) + pairs[1]
    order = np.argsort(keys, kind="stable")
    keys, pairs = keys[order], pairs[:, order]
    if not len(keys):
        return pairs
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    shared = np.add.reduceat(pairs[2], starts)
    pairs = pairs[:, starts]
    pairs[2] = shared
    return pairs


def _best(pairs: np.ndarray, most: int) -> np.ndarray:
    """The first ``most`` related articles of each article."""
    article, related, shared, readers, related_readers = pairs
    pairs = pairs[:, np.lexsort((related, -shared, -shared / (readers + related_readers - shared), article))]
    rank = np.arange(pairs.shape[1]) - np.searchsorted(pairs[0], pairs[0])
    return pairs[:, rank < most]


def _counter(most: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count block pair by block pair. The first and the last may go on in other tasks, so all of their counts leave."""
        current, parts, is_first = None, [], True

        def rows(everything: bool) -> pa.RecordBatch:
            pairs = _summed(parts) if everything else _best(_summed(parts), most)
            columns = [pa.array(c, t) for c, t in zip(pairs, [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64()])]
            return pa.RecordBatch.from_arrays(columns, ["article_id", "related_id", "shared_readers", "readers", "related_readers"])

        for batch in batches:
            blocks = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            pairs = batch.column(2).value_lengths().to_numpy().astype(np.int64) * batch.column(3).value_lengths().to_numpy()
            steps = np.vstack([blocks, np.cumsum(pairs) // _AT_ONCE])
            starts = np.flatnonzero(np.append(True, (steps[:, 1:] != steps[:, :-1]).any(0)))[: len(batch)]
            for a, b in zip(starts, [*starts[1:], len(batch)]):
                if current != (key := tuple(blocks[:, a])):
                    if parts:
                        yield rows(is_first)
                        is_first = False
                    current, parts = key, []
                parts.append(_shared(batch.column(2).slice(a, b - a), batch.column(3).slice(a, b - a)))
                if len(parts) > 3:
                    parts = [_summed(parts)]
        if parts:
            yield rows(True)

    return count


def related_articles(parsed: DataFrame, most: int = MOST_RELATED, block_articles: int = BLOCK_ARTICLES) -> DataFrame:
    """For every article, the ``most`` articles that share most of its readers.

    ``similarity`` is the number of visitors who read both, divided by those who
    read at least one. Ties go to more shared readers, then to the smaller
    article number. Repeated views count once. Articles without a number, and
    those that share no reader with another, have no row.
    """
    spark = parsed.sparkSession
    folder = new_run_folder(spark, "article-readers")
    views = page_views(parsed).where((url_type("url") == ARTICLE_PAGE) & F.col("article_id").isNotNull())
    views.select("article_id", F.struct(*VISITOR).alias("visitor")).distinct().write.parquet(folder)
    reads = spark.read.parquet(folder)
    articles = reads.groupBy("article_id").agg(F.count(F.lit(1)).alias("readers"))
    blocks = max(1, -(-articles.count() // block_articles))

    lists = (
        reads.join(articles, "article_id")
        .groupBy("visitor", F.pmod(F.hash("article_id"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("article_id", "readers")).alias("articles"))
    )
    block_pairs = lists.join(lists.toDF("visitor", "other_block", "others").hint("merge"), "visitor")
    counted = (
        block_pairs.select("block", "other_block", "articles", "others", F.xxhash64("visitor").alias("share"))
        .repartitionByRange("block", "other_block", "share").sortWithinPartitions("block", "other_block")
        .drop("share").mapInArrow(_counter(most), _PAIRS)
    )
    # pairs counted in several tasks are added up here; all others have one row
    best_first = [F.desc("similarity"), F.desc("shared_readers"), "related_id"]
    return (
        counted.groupBy("article_id", "related_id", "readers", "related_readers")
        .agg(F.sum("shared_readers").alias("shared_readers"))
        .withColumn("similarity", F.col("shared_readers") / (F.col("readers") + F.col("related_readers") - F.col("shared_readers")))
        .withColumn("position", F.row_number().over(Window.partitionBy("article_id").orderBy(*best_first)))
        .where(F.col("position") <= most)
        .select("article_id", "position", "related_id", "shared_readers", "similarity")
    )
