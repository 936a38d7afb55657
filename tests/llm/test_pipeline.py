from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, small_dir)
    assert out.columns == [*docs.columns, "shard", "slot"]
    rows = out.select("doc_id", "shard").collect()
    kept = {r.doc_id for r in rows}
    assert 0.7 * docs.count() < len(kept) <= docs.count()
    shards = Counter(r.shard for r in rows)
    assert len(shards) == corpus_pipeline.SHARDS and max(shards.values()) - min(shards.values()) <= 1


def test_documents_keep_their_own_columns(spark, small_dir, tmp_path):
    # Columns named like those that the stages use inside, and some odd rows.
    names = ["score", "n_words", "epoch", "_cut", "rejected", "matches", "mix_slot"]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name in names:
        docs = docs.withColumn(name, F.concat(F.lit(name), "doc_id"))
    odd = docs.limit(2).withColumn("text", F.lit(None).cast("string")).withColumn("doc_id", F.col("doc_id") + 10**6)
    docs.union(odd).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{small_dir}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "shard", "slot"]
    wrong = F.lit(False)
    for name in names:
        wrong = wrong | ~F.col(name).eqNullSafe(F.concat(F.lit(name), "doc_id"))
    assert out.count() > 100 and out.where(wrong | (F.col("doc_id") >= 10**6)).count() == 0


def test_different_texts_with_one_id_survive(spark):
    texts = [" ".join(f"{x}{i}" for i in range(40)) for x in "abc"]
    rows = [(1, texts[0], "x"), (1, texts[1], "x"), (1, texts[1], "x"), (2, texts[2], "x"), (3, texts[2], "x"), (None, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles string")
    out = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(map(str, out.select("doc_id", "text").collect())) == sorted(map(str, spark.createDataFrame([rows[i][:2] for i in (0, 1, 3, 5)], "doc_id long, text string").collect()))
    assert {r.n_shingles for r in out.collect()} == {"x"}
