"""Removes lines that many documents share, keeping each in one document.

Lines are exploded with their positions, normalised and hashed; the documents of each
hash are counted; lines over the threshold are dropped everywhere but in the document
with the largest id; and the other lines are put together again by position. All of it is
DataFrame functions. The hashes are written once to the shared checkpoint folder and read
for both the count and the removal. A line found in a large share of all documents is counted by partial
aggregates and its removal is joined back under a salt, so no task receives all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import lower_ascii, strip_ascii
from tidewater.sources import storage

SALTS = 32


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Position and two 64-bit hashes of each line whose key has at least ``min_chars`` code points."""
    lines = docs.select("doc_id", "digest", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    bare = strip_ascii(F.col("line"))
    key = lower_ascii(bare)
    return lines.filter(F.char_length(bare) >= min_chars).select("doc_id", "digest", "pos", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))


def shared_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """Hashes found in at least ``min_docs`` documents, and the document that keeps them."""
    counted = lines.groupBy("h1", "h2").agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("keeper"))
    return counted.filter(F.col("docs") >= min_docs).drop("docs")


def drop_shared_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    A line's key is the line without ASCII white space at its ends and with A-Z
    lower-cased. A line repeated inside one document counts as one document and goes or
    stays as a whole. Rows that share a ``doc_id`` count as one document. Rows without a
    ``doc_id`` are not counted and keep every line. A null text is one empty line and
    stays null. Other columns pass through, whatever their names; columns named
    ``n_lines`` or ``n_dropped`` are replaced.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text")
    staged = storage.shared_work_dir(docs.sparkSession, "lines")
    long_lines(keyed, min_chars).write.parquet(staged)
    lines = docs.sparkSession.read.parquet(staged)
    shared = shared_lines(lines, min_docs).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = lines.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    gone = salted.join(shared, ["h1", "h2", "salt"]).filter(F.col("doc_id") < F.col("keeper"))
    gone = gone.groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")).agg(F.collect_set("pos").alias("gone"))

    whole = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("digest"))
    joined = whole.join(gone, (F.col("doc.doc_id") == F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
    cut = joined.withColumn("lines", F.split(F.coalesce("doc.text", F.lit("")), "\n", -1))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    kept = F.array_join(F.transform(stay, lambda p: F.get("lines", p)), "\n")
    counted = cut.select("doc", F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(kept).alias("kept"), F.size("lines").cast("long").alias("before"), F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("dropped"))
    columns = [(F.col("kept") if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return counted.select(*columns, F.col("before").alias("n_lines"), F.col("dropped").alias("n_dropped"))


def documents_without_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with lines of 5 or more documents removed: line counts and a digest of what stays."""
    kept = drop_shared_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


#: The same result in DuckDB over the view ``documents``; ids must be unique.
SHARED_LINES_SQL = """
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         unnest(range(len(string_split(coalesce(text, ''), chr(10))))) AS pos
  FROM documents
), keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), shared AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
  SELECT k.*, s.keeper IS NOT NULL AND k.doc_id <> s.keeper AS gone FROM keyed k LEFT JOIN shared s USING (key)
)
SELECT doc_id, count(*)::BIGINT AS n_lines, count(*) FILTER (gone)::BIGINT AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
