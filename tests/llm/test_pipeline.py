"""The whole preparation on a small corpus with odd rows.  All texts and data in it are made up."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_the_pipeline_keeps_clean_documents_whole(spark, scratch):
    draw = random.Random(3)
    stock = ["".join(draw.choice("abcdefghijklmnoprstu") for _ in range(draw.randint(2, 8))) for _ in range(900)]

    def prose(n):
        return " ".join(draw.choice(stock) for _ in range(n))

    item, base = prose(40), prose(200)
    texts = {1: base, 2: base, 3: base + " more", 4: f"{prose(60)} {item} {prose(60)}", 5: prose(30_000), 6: None, 7: "",
             8: f"{prose(50)} mail jo@x.example.com today", 9: prose(80), None: prose(70)}
    rows = [*texts.items(), (9, texts[9])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", "text", F.lit("en").alias("lang"), F.lit("web").alias("source"), F.length("text").cast("long").alias("n_chars"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(0, item), (1, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert {1, 5, 8, 9, None} <= set(got) <= {1, 5, 6, 7, 8, 9, None}
    # tokens are decoded apart, with a mark at the end of each word
    plain = {k: "".join(r.decoded.replace("</w>", "").split()) for k, r in got.items()}
    assert plain[5] == texts[5].replace(" ", "") and got[5].n_tokens >= 30_000
    assert "example" not in plain[8] and "[email]" in plain[8]

    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{scratch}/{name}.parquet").limit(0).write.parquet(f"{scratch}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
