"""Document fingerprints by one-permutation MinHash, in DataFrame functions only.

Each five-word shingle is hashed once; the hash's high bits choose a bin and the smallest
hash of a bin stands for it. An empty bin borrows from the first filled one in a random
order of its own, the same for all documents (optimal densification). Only the low
bits of each bin are kept, and the share of equal bins is corrected for the chance that
low bits agree by accident.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.words import words_of
from tidewater.sources import storage

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
KEPT_BITS = 8
#: Bins that an empty bin tries before it ranks all filled ones.
TURNS = 8
#: Ids that one window task orders.
BLOCK_IDS = 1024


def lenders(turn: int) -> Column:
    """For each bin, the bin it tries to borrow from in this turn."""
    return F.array(*[F.lit(int(b)) for b in np.random.default_rng(turn).integers(0, BINS, BINS)])


def shingle_hashes(words: Column) -> Column:
    """One hash for each run of five words; for a shorter text one for all its words, if it has any."""
    runs = F.size(words) - SHINGLE_WORDS + 1
    zipped = F.arrays_zip(*[F.slice(words, k, F.greatest(runs, F.lit(0))) for k in range(1, SHINGLE_WORDS + 1)])
    short = F.when(F.size(words) == 0, F.array().cast("array<bigint>")).otherwise(F.array(F.xxhash64(words)))
    return F.when(runs > 0, F.transform(zipped, lambda run: F.xxhash64(run))).otherwise(short)


def with_sketch(docs: DataFrame, text: Column, name: str) -> DataFrame:
    """Adds the low bits of every bin as an array of bytes (less 128); empty for a text without words."""
    hashed = docs.withColumn("_w", words_of(text)).withColumn("_s", F.sort_array(shingle_hashes(F.col("_w"))))
    bin_of = lambda h: F.shiftrightunsigned(h, 64 - BIN_BITS)
    first = lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get("_s", i - 1)))
    low = lambda h: F.struct(bin_of(h).alias("bin"), h.bitwiseAND((1 << KEPT_BITS) - 1).alias("low"))
    binned = hashed.withColumn("_f", F.transform(F.filter("_s", first), low))

    every = F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long"))
    empty = F.transform(F.array_except(every, F.col("_f.bin")), lambda e: F.struct(e.alias("bin"), F.lit(None).cast("long").alias("low")))
    binned = binned.withColumn("_b", F.sort_array(F.concat("_f", empty))["low"])
    ranked = lambda i: F.array_min(F.transform("_f", lambda f: F.struct(F.xxhash64(i, f["bin"]).alias("order"), f["low"].alias("low"))))["low"]
    borrowed = lambda b, i: F.coalesce(b, *[F.get("_b", F.get(lenders(turn), i)) for turn in range(TURNS)], ranked(i))
    filled = F.when(F.size("_f") == BINS, F.col("_b")).otherwise(F.transform("_b", borrowed))
    sketch = F.when(F.size("_f") == 0, F.array().cast("array<tinyint>")).otherwise(F.transform(filled, lambda b: (b - 128).cast("tinyint")))
    return binned.withColumn(name, sketch).drop("_w", "_s", "_f", "_b")


def packed(sketch: Column) -> Column:
    """A sketch as text, two hexadecimal digits a bin; all zeros for a text without words."""
    digits = F.array_join(F.transform(sketch, lambda b: F.substring(F.hex(b.cast("int") + 128 + 256), 2, 2)), "")
    return F.when(F.size(sketch) == 0, F.lit("00" * BINS)).otherwise(F.lower(digits))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingles behind two sketches; 1 for two texts without words."""
    equal = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0)))
    chance = 2.0**-KEPT_BITS
    share = F.greatest((equal / BINS - chance) / (1 - chance), F.lit(0.0))
    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")).otherwise(share)


def next_blocks(blocks: DataFrame) -> DataFrame:
    """Adds to each distinct ``_block`` the ``next`` smaller one; the largest follows the smallest."""
    folder = storage.shared_work_dir(blocks.sparkSession, "blocks")
    blocks.repartitionByRange("_block").withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    blocks = blocks.sparkSession.read.parquet(folder)
    down = Window.orderBy(F.desc("head"))
    ranges = blocks.groupBy("_range").agg(F.max("_block").alias("head"))
    ranges = ranges.select("_range", F.coalesce(F.lead("head").over(down), F.first("head").over(down)).alias("after"))
    in_range = F.lead("_block").over(Window.partitionBy("_range").orderBy(F.desc("_block")))
    return blocks.withColumn("_lead", in_range).join(ranges, "_range").select("_block", F.coalesce("_lead", "after").alias("next"))


def with_next(docs: DataFrame) -> DataFrame:
    """Adds ``next_text`` and ``next_sketch`` of the document with the next smaller id; the first follows the last.

    Ids are ordered in blocks, and the last document of a block takes the head of the next
    block that has documents. Blocks are ordered in ranges, which Spark chooses and a small
    table in the shared checkpoint folder keeps, so that widely spread ids, with a block for
    each document, are never ordered in one task. Equal ids follow in the order of a hash of their texts, and
    rows without an id come last.
    """
    rank = F.coalesce("doc_id", F.lit(-(2**63)))
    placed = docs.withColumns({"_rank": rank, "_tie": F.xxhash64("text"), "_block": F.floor(rank / BLOCK_IDS)})
    order = Window.partitionBy("_block").orderBy(F.desc("_rank"), "_tie")
    led = placed.withColumns({"_t": F.lead("text").over(order), "_k": F.lead("sketch").over(order), "_tail": F.lead(F.lit(False), 1, True).over(order)})

    narrow = docs.select("text", rank.alias("_rank"), F.xxhash64("text").alias("_tie")).withColumn("_block", F.floor(F.col("_rank") / BLOCK_IDS))
    heads = narrow.groupBy("_block").agg(F.max_by("text", F.struct("_rank", F.bitwise_not("_tie"))).alias("head_text"))
    onward = next_blocks(narrow.select("_block").distinct()).select(F.col("_block").alias("of_block"), F.col("next").alias("_block"))
    heads = with_sketch(heads.join(onward, "_block").select("of_block", "head_text"), F.col("head_text"), "head_sketch")
    joined = led.join(heads, (F.col("_block") == F.col("of_block")) & F.col("_tail"), "left")
    pick = lambda head, lead: F.when(F.col("_tail"), F.col(head)).otherwise(F.col(lead))
    return joined.select(*docs.columns, pick("head_text", "_t").alias("next_text"), pick("head_sketch", "_k").alias("next_sketch"))


def edited_text(text: Column, next_text: Column) -> Column:
    """The text with its last half replaced by as many code points from the start of the next."""
    size = F.char_length(text)
    half = F.floor(size / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), size - half), F.substring(next_text, F.lit(1), half))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, and how alike they and the next document are."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(with_sketch(docs, F.col("text"), "sketch")).withColumn("edited", edited_text(F.col("text"), F.col("next_text")))
    both = with_sketch(pairs, F.col("edited"), "edited_sketch")
    return both.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        packed(F.col("sketch")).alias("fingerprint"),
        packed(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
