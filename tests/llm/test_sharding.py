import zlib
from collections import Counter

from dealscope.llm.sharding import interleave, shard_manifest


def test_shards_match_the_mixture(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 17}", "x") for i in range(3000)]
    rows += [(i, None, "x") for i in range(90)] + [(5, "only", "x")] * 40 + [(None, f"single{i}", "x") for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, source string, slot string")
    out = interleave(df, 7)
    assert out.columns == ["doc_id", "source", "shard", "slot"]
    got = out.collect()
    assert Counter((r.doc_id, r.source) for r in got) == Counter((a, b) for a, b, _ in rows)
    per_shard = Counter(r.shard for r in got)
    assert set(per_shard) == set(range(7)) and max(per_shard.values()) - min(per_shard.values()) <= 1
    for s, n in per_shard.items():
        assert sorted(r.slot for r in got if r.shard == s) == list(range(n))
    total, cells = Counter(r.source for r in got), Counter((r.source, r.shard) for r in got)
    assert all(abs(cells[k, s] - n / 7) < 2 + n * len(total) / len(rows) for k, n in total.items() for s in range(7))
    singles = Counter(r.shard for r in got if (r.source or "").startswith("single"))
    assert len(singles) > 3
    assert interleave(df.limit(0), 7).count() == 0
    assert {r.shard for r in interleave(df.limit(2), 7).collect()} <= set(range(7))


def test_manifest_covers_every_document(spark, small_dir):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = shard_manifest(spark, small_dir).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in docs.items()}
    assert len(rows) == len(docs) and {r.law for r in rows} == {"rows"}
