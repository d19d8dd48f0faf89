"""Word count and the queries around it, over landed text lines.

Tokens come from one JVM regular expression per line (see
:mod:`tidewater.functions.text`); counting is a hash aggregate with map-side
partial aggregation, so a very common word costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import text
from tidewater.operators.running import running_sum
from tidewater.sources import topics

TOP_WORDS = 100
TRENDING = 10
SKETCH_SHARE = 0.001
SKETCH_ITEMS = 24576
DISTINCT_RSD = 0.005

# The word histogram as DuckDB states it: ASCII word runs of the lower-cased
# line, plus one empty token for an empty line or a line that starts with a
# separator before its first word character.
WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS count FROM (
  SELECT unnest(regexp_extract_all(lower(text), '[A-Za-z0-9_]+')) AS word FROM text_lines
  UNION ALL
  SELECT '' FROM text_lines WHERE text = '' OR regexp_matches(lower(text), '^[^A-Za-z0-9_]+[A-Za-z0-9_]')
) GROUP BY word
"""

# Word counts per landed file.
WORD_COUNT_BY_FILE_SQL = r"""
SELECT file_path, word, count(*)::BIGINT AS count FROM (
  SELECT file_path, unnest(regexp_extract_all(lower(text), '[A-Za-z0-9_]+')) AS word FROM text_lines
  UNION ALL
  SELECT file_path, '' FROM text_lines
  WHERE text = '' OR regexp_matches(lower(text), '^[^A-Za-z0-9_]+[A-Za-z0-9_]')
) GROUP BY file_path, word
"""

# The 100 most frequent words, ties by word.
TOP_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY count DESC, word))::INTEGER AS rank, word, count
FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 100
"""

# Each day's ten words whose share rose most, compared by whole numerators.
TRENDING_WORDS_SQL = f"""
WITH days_of AS (
  SELECT file_path, list_filter(string_split(file_path, '/'), lambda x: regexp_full_match(x, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         AND x[1:4] <> '0000' AND try_cast(x AS DATE) IS NOT NULL)[1]::DATE AS day
  FROM (SELECT DISTINCT file_path FROM text_lines)),
counts AS (SELECT day, word, sum(count)::HUGEINT AS n FROM ({WORD_COUNT_BY_FILE_SQL}) JOIN days_of USING (file_path) WHERE day IS NOT NULL GROUP BY ALL),
days AS (SELECT day, t, lag(day) OVER (ORDER BY day) AS before, lag(t) OVER (ORDER BY day) AS t0 FROM (SELECT day, sum(n)::HUGEINT AS t FROM counts GROUP BY day)),
gains AS (
  SELECT c.day, c.word, c.n, c.n * t0 - coalesce(p.n, 0) * t AS gain, t::DOUBLE * t0 AS whole
  FROM counts c JOIN days d ON c.day = d.day LEFT JOIN counts p ON p.day = d.before AND p.word = c.word WHERE t0 IS NOT NULL)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY gain DESC, word))::INTEGER AS rank, word, n::BIGINT AS count, gain::DOUBLE / whole AS rise
FROM gains WHERE gain > 0 QUALIFY rank <= 10
"""

# Every token occurrence with its 0-based position in its line's token list.
TOKENIZE_LINES_SQL = r"""
WITH t AS (
  SELECT line_id,
         CASE WHEN text = '' OR regexp_matches(lower(text), '^[^A-Za-z0-9_]+[A-Za-z0-9_]')
              THEN list_prepend('', regexp_extract_all(lower(text), '[A-Za-z0-9_]+'))
              ELSE regexp_extract_all(lower(text), '[A-Za-z0-9_]+') END AS words
  FROM text_lines)
SELECT line_id, unnest(range(len(words)))::INTEGER AS pos, unnest(words) AS word FROM t
"""

# Word histogram over Unicode word runs (letters, marks, numbers and "_"); no empty tokens.
WORD_COUNT_UNICODE_SQL = r"""
SELECT word, count(*)::BIGINT AS count FROM (
  SELECT unnest(regexp_extract_all(lower(text), '[\pL\pM\pN_]+')) AS word FROM text_lines
) GROUP BY word
"""

# Every line measured in UTF-16 code units, code points and UTF-8 bytes.
LINE_LENGTHS_SQL = r"""
SELECT line_id,
       (length(text) + length(regexp_replace(text, '[^\x{10000}-\x{10FFFF}]', '', 'g')))::BIGINT AS utf16_units,
       length(text)::BIGINT AS code_points,
       octet_length(encode(text))::BIGINT AS utf8_bytes
FROM text_lines
"""

# Global running total of line lengths (UTF-16 units) in line_id order.
GLOBAL_RUNNING_TOTAL_SQL = r"""
SELECT line_id, chars, (sum(chars) OVER (ORDER BY line_id))::BIGINT AS total_chars FROM (
  SELECT line_id,
         (length(text) + length(regexp_replace(text, '[^\x{10000}-\x{10FFFF}]', '', 'g')))::BIGINT AS chars
  FROM text_lines)
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.read_text_lines(spark, topics.table_path(tables_dir, "text_lines"))


def tokens_of(lines: DataFrame, pattern: str = text.ASCII_WORD_PATTERN) -> DataFrame:
    """One row per token occurrence: the line's columns plus ``pos`` and ``word``."""
    return lines.select("*", F.posexplode(text.word_tokens(F.col("text"), pattern)).alias("pos", "word"))


def count_words(lines: DataFrame, pattern: str = text.ASCII_WORD_PATTERN, by: tuple[str, ...] = ()) -> DataFrame:
    """Word histogram of ``lines`` (optionally per ``by`` columns): ``word``, ``count``."""
    words = lines.select(*by, F.explode(text.word_tokens(F.col("text"), pattern)).alias("word"))
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-folded word histogram over all landed text lines."""
    return count_words(_lines(spark, tables_dir))


def word_count_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word histogram whose tokens are runs of Unicode letters, marks, numbers and ``_``."""
    return count_words(_lines(spark, tables_dir), text.UNICODE_WORD_PATTERN)


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per landed file."""
    return count_words(_lines(spark, tables_dir), by=("file_path",))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent words; ties broken by word in code point order."""
    order = [F.col("count").desc(), F.col("word").asc()]
    top = word_count(spark, tables_dir).orderBy(*order).limit(TOP_WORDS)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "count")


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence with its line and 0-based position."""
    return tokens_of(_lines(spark, tables_dir)).select("line_id", F.col("pos").cast("int").alias("pos"), "word")


def line_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's length in UTF-16 code units, code points and UTF-8 bytes."""
    t = F.col("text")
    return _lines(spark, tables_dir).select(
        "line_id",
        text.utf16_length(t).alias("utf16_units"),
        text.code_point_length(t).alias("code_points"),
        text.utf8_length(t).alias("utf8_bytes"),
    )


def global_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of line lengths (UTF-16 units) over the whole table in line order."""
    lines = _lines(spark, tables_dir).select("line_id", text.utf16_length(F.col("text")).alias("chars"))
    return running_sum(lines, "chars", ["line_id"], "total_chars").select("line_id", "chars", "total_chars")


def day_of_path(path: Column) -> Column:
    """The first part of a path that is a real date written YYYY-MM-DD, as a DATE."""
    dated = F.filter(F.split(path, "/"), lambda part: part.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & ~part.startswith("0000") & part.try_cast("date").isNotNull())
    return F.try_element_at(dated, F.lit(1)).try_cast("date")


def trending_words(lines: DataFrame, most: int = TRENDING) -> DataFrame:
    """The words of each day whose share of its tokens rose most against the latest day before it.

    Shares are fractions, and all rises of one day have the same denominator: their
    numerators are compared as whole numbers, without rounding. Words are shuffled once; the
    window of a word holds one row a day.
    """
    counts = count_words(lines.select("text", day_of_path(F.col("file_path")).alias("day")).where(F.col("day").isNotNull()), by=("day",))
    days = counts.groupBy("day").agg(F.sum("count").alias("tokens"))
    by_day = Window.orderBy("day")
    days = days.withColumn("day_before", F.lag("day").over(by_day)).withColumn("tokens_before", F.lag("tokens").over(by_day))
    by_word = Window.partitionBy("word").orderBy("day")
    earlier = counts.withColumn("last_day", F.lag("day").over(by_word)).withColumn("last_count", F.lag("count").over(by_word))
    joined = earlier.join(days.where(F.col("day_before").isNotNull()), "day")
    before = F.when(F.col("last_day") == F.col("day_before"), F.col("last_count")).otherwise(0)
    whole = lambda column: column.cast("decimal(19,0)")
    gain = whole(F.col("count")) * whole(F.col("tokens_before")) - whole(before) * whole(F.col("tokens"))
    order = Window.partitionBy("day").orderBy(F.col("gain").desc(), "word")
    ranked = joined.withColumn("gain", gain).where(F.col("gain") > 0).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    rise = F.col("gain").cast("double") / (whole(F.col("tokens")) * whole(F.col("tokens_before"))).cast("double")
    return ranked.select("day", "rank", "word", "count", rise.alias("rise"))


def trending_words_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's ten trending words, by the dates in the paths of the landed files."""
    return trending_words(_lines(spark, tables_dir))


def distinct_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++, 0.5% standard error)."""
    words = _lines(spark, tables_dir).select(F.explode(text.word_tokens(F.col("text"))).alias("word"))
    return words.agg(F.approx_count_distinct("word", DISTINCT_RSD).cast("double").alias("distinct_words"))


def word_frequency_sketch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words carrying at least 0.1% of all tokens, with their counts.

    Each task keeps a frequent-items sketch of bounded size, and only sketches are
    shuffled. An estimate is never below the true count, and above it by at most
    3.5 tokens in ``SKETCH_ITEMS`` / 0.75, here about 0.011% of all tokens.
    """
    words = _lines(spark, tables_dir).select(F.explode(text.word_tokens(F.col("text"))).alias("word"))
    # No more than 1 / SKETCH_SHARE words and those within the error can reach the share.
    most = int(2 / SKETCH_SHARE)
    summary = words.agg(F.expr(f"approx_top_k(word, {most}, {SKETCH_ITEMS})").alias("top"), F.count("*").alias("n"))
    found = summary.select("n", F.inline("top")).where(F.col("count") >= F.col("n") * F.lit(SKETCH_SHARE))
    return found.select(F.col("item").alias("word"), F.col("count").alias("est_count"))
