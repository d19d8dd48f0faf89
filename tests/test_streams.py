import pytest
from pyspark.sql import functions as F
from tidewater.operators.selection import value_at
from tidewater.sources import storage, topics
from tidewater.streaming import counts

from .helpers import topic_of

#: Made-up messages; the records of each group of ``seq`` values land as one file, in this order.
NAMES = [f'{{"name": "{n} x"}}' for n in ("ann", "bo", "ann", "cleo", "dee", "bo", "ann", "eve", "flo", "bo")]
TIMES = [f'{{"time": "2026-03-14T08:{i % 3:02}:00Z"}}' for i in range(10)]
ARRIVALS = [(5, 9, 7), (0, 1, 2, 5), (3, 8, 0), (4, 6, 9)]


def land(spark, values, groups, folder):
    topic = topic_of(spark, values)
    for group in groups:
        topic.where(F.col("seq").isin(*group)).coalesce(1).write.mode("append").parquet(folder)


def run(start, spark, values, sink, **options):
    source = storage.shared_work_dir(spark, "arrivals")
    checkpoint = storage.shared_work_dir(spark, "stream-checkpoint")
    land(spark, values, ARRIVALS[:2], source)
    for group in (ARRIVALS[2:], []):
        start(spark, source, sink, checkpoint, max_files_per_trigger=1, **options).awaitTermination()
        land(spark, values, group, source)
    start(spark, source, sink, checkpoint, max_files_per_trigger=1, **options).awaitTermination()


def words_of(spark, values, groups, folder):
    lines = [(i, "a.txt", i + 1, v) for i, v in enumerate(values)]
    for group in groups:
        spark.createDataFrame([lines[i] for i in group], topics.TEXT_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_value_at_share(spark):
    for values, block in (([5, 1, 1, 9, 7, None], 3), ([-4, -3, 10, 11, 12], 4), ([3], 2)):
        df = spark.createDataFrame([(v,) for v in values], "v bigint")
        distinct = sorted({v for v in values if v is not None})
        assert [value_at(df, "v", share, block) for share in (0, 0.5, 1)] == [distinct[0], distinct[len(distinct) // 2], None]
