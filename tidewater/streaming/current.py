"""Tables that show what holds now, over streams whose later records replace or correct earlier ones.

The streams collect decoded records, each once, whatever order they arrive in. What is current
follows from all of them: a restarted job replaces the results of its earlier runs, a file
landed again replaces its earlier landings, and a late name changes the totals after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidewater.operators import messages
from tidewater.operators.running import running_sum
from tidewater.operators.runs import BLOCK, number_runs
from tidewater.plans.word_queries import count_words
from tidewater.sources import sinks, topics
from tidewater.streaming.batches import run_batch, start_stream

RESULTS = StructType([StructField("seq", LongType()), StructField("msg_partition", IntegerType()), StructField("msg_offset", LongType()), StructField("firstname", StringType()), StructField("totalchars", LongType())])
LINES = StructType([StructField("seq", LongType()), StructField("file_path", StringType()), StructField("line_no", IntegerType()), StructField("text", StringType())])
NAMES = StructType([StructField("seq", LongType()), StructField("at", LongType()), StructField("length", LongType())])
CLOCKS = StructType([StructField("seq", LongType()), StructField("usecs", LongType())])


def first_name_results(topic: DataFrame) -> DataFrame:
    """Decodable messages of a first-name result topic."""
    decoded = messages.firstname_messages(topic).select(RESULTS.names)
    return topics.one_per_seq_where(decoded, F.col("firstname").isNotNull() & F.col("totalchars").isNotNull())


def text_lines(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("line_id").alias("seq"), *LINES.names[1:])


def name_times(topic: DataFrame) -> DataFrame:
    """When each accepted name was created, in epoch microseconds, and the length of its first name."""
    decoded = messages.name_messages(topic).select("seq", F.unix_micros("msg_ts").alias("at"), "length", "reason")
    return topics.one_per_seq_where(decoded, F.col("reason").isNull(), drop=("reason",))


def clock_times(topic: DataFrame) -> DataFrame:
    decoded = messages.time_messages(topic).select(*CLOCKS.names, "reason")
    return topics.one_per_seq_where(decoded, F.col("reason").isNull(), drop=("reason",))


def start_collecting(stream: DataFrame, sink_dir: str, checkpoint_dir: str, decode: Callable[[DataFrame], DataFrame], available_now: bool = True):
    """Start collecting the records that ``decode`` makes of a stream, one per ``seq``, exactly once."""

    def keyed(batch: DataFrame) -> DataFrame:
        return batch if "seq" in batch.columns else batch.withColumn("seq", F.col("line_id"))

    def each_batch(batch: DataFrame, batch_id: int, to: sinks.Submission) -> None:
        rows = lambda df, state: topics.one_per_seq(decode(df)).withColumn("status", F.lit(sinks.PUBLISHED))
        run_batch(keyed(batch), batch_id, to, rows, {"hwm": None}, track_handled=True)

    return start_stream(stream, sink_dir, checkpoint_dir, each_batch, available_now)


def collected(spark: SparkSession, sink_dir: str, schema: StructType) -> DataFrame:
    return sinks.read_status(spark, sink_dir, sinks.PUBLISHED, schema)


def current_results(results: DataFrame, block: int = BLOCK) -> DataFrame:
    """Results that no later run of their partition has replaced: those above every later run's total.

    Every restart of the name job begins again at the earliest name, so a run replaces earlier
    results as far as its total has come. Only one row a run is compared with later runs.
    """
    runs = number_runs(results, "totalchars", "msg_offset", ["msg_partition"], block, ties=("seq",))
    reached = runs.groupBy("msg_partition", "run_no").agg(F.max("totalchars").alias("total"))
    later = Window.partitionBy("msg_partition").orderBy("run_no").rowsBetween(1, Window.unboundedFollowing)
    replaced = reached.select("msg_partition", "run_no", F.max("total").over(later).alias("replaced"))
    current = runs.join(replaced, ["msg_partition", "run_no"]).where(F.col("replaced").isNull() | (F.col("totalchars") > F.col("replaced")))
    return current.select("seq", "msg_partition", F.col("run_no").cast("int").alias("run_no"), "firstname", "totalchars")


def newest_landing(lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """Lines of each file's last landing; a landing begins where line numbers stop rising."""
    landings = number_runs(lines, "line_no", "seq", ["file_path"], block, rises=True)
    newest = landings.groupBy("file_path").agg(F.max("run_no").alias("run_no"))
    return landings.join(newest, ["file_path", "run_no"]).select(lines.columns)


def newest_word_counts(lines: DataFrame) -> DataFrame:
    return count_words(newest_landing(lines))


def totals_at_clock_times(clocks: DataFrame, names: DataFrame, block_micros: int = 600_000_000) -> DataFrame:
    """For each clock message the number of names created by then (``names``), and what their first names add up to.

    Both kinds of record lie on one time line, cut into blocks of ten minutes. Names at the
    very instant count. Number and length are summed as one value: the number in the digits
    above the length.
    """
    shift = F.lit(10**18).cast("decimal(38,0)")
    asks = clocks.select("seq", F.col("usecs").alias("at"), F.lit(1).alias("asks"), F.lit(0).cast("decimal(38,0)").alias("value"))
    tells = names.select("seq", "at", F.lit(0).alias("asks"), (shift + F.col("length")).cast("decimal(38,0)").alias("value"))
    line = running_sum(asks.unionByName(tells), "value", ["at", "asks", "seq"], "sum", block_width=block_micros, kind="decimal(38,0)").where("asks = 1")
    number = F.floor(F.col("sum") / shift).cast("long")
    return line.select("seq", F.col("at").alias("usecs"), number.alias("names"), (F.col("sum") % shift).cast("long").alias("totalchars"))
