import random

from pyspark.sql import functions as F

import corpus_pipeline

LINE = "Subscribe to our letter to read more of these made-up words"


def test_every_stage_does_its_part(spark, documents, tmp_path):
    """Made-up documents: toxic ones say so, some share a line, some are copies, two share a passage."""
    pick = random.Random(3)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    text = lambda n: " ".join(pick.choice(words) for _ in range(n))
    plain, passage = {i: text(120) for i in range(200)}, text(60)
    for i in range(100, 150):
        plain[i] += " vile nasty slur" * 8
    for i in range(10, 20):
        plain[i] += f"\n{LINE}"
    plain[31] = plain[30]
    plain[41] = f"{text(60)} {passage} {text(60)}"
    plain[40] = f"{text(60)} {passage} {text(60)}"
    rows = [*plain.items(), (300, None), (301, ""), (302, " ")]
    documents(rows, ", n_tokens int").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(100 <= i < 150)) for i in range(0, 200)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, path = docs.columns, f"{tmp_path}/{name.replace(' ', '-')}"
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = {i for i, _ in rows} - set(range(100, 150))
    assert len(kept["toxicity"].keys() - clean) <= 2 and len(clean - kept["toxicity"].keys()) <= 2
    assert sum(LINE in (t or "") for t in kept["line dedup"].values()) == 1
    groups = kept["near-duplicates"].keys()
    assert len({30, 31} & groups) == 1 and len({300, 301, 302} & groups) == 1
    assert sum(passage in (t or "") for t in kept["repeated passages"].values()) == 1
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == kept["repeated passages"].keys()
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 4096


def test_no_documents_give_no_pieces(spark, documents, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
