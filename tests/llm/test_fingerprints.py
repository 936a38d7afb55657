import hashlib
import random

import pyarrow as pa

from dealscope.llm.fingerprints import MOST, add_fingerprints, containment, fingerprint_shift_report, fingerprints


def _text(rng, n):
    return " ".join("".join(rng.choice("abcdefgé") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_insertions_move_chunks_but_keep_them():
    rng = random.Random(3)
    text = _text(rng, 800)
    moved = text[:1000] + " a few new words " + text[1000:]
    one, two, other = fingerprints(pa.array([text, moved, _text(rng, 800)]))
    assert containment(one, two) > 0.95 and containment(one, other) < 0.05
    assert containment(one, one) == 1.0
    assert sum(int(one[i + 8 : i + 10], 16) for i in range(0, len(one), 10)) == len(text.encode())


def test_fingerprints_do_not_depend_on_neighbours():
    rng = random.Random(4)
    texts = [None, "", "a", "x" * 5000, *(_text(rng, rng.randrange(1, 90)) for _ in range(50)), "", None]
    together = fingerprints(pa.array(texts))
    assert together == [fingerprints(pa.array([t], pa.string()))[0] for t in texts]
    assert together[0] == together[1] == "" and together[3]
    assert len(together[3]) // 10 >= 5000 // MOST


def test_column_replaces_a_clashing_one(spark):
    df = spark.createDataFrame([(1, "one two", 5), (2, None, None)], "id int, text string, Fingerprint int")
    rows = {r.id: r.fingerprint for r in add_fingerprints(df).collect()}
    assert rows[2] == "" and len(rows[1]) == 10
    assert add_fingerprints(df.limit(0)).count() == 0


def test_report_follows_document_order(spark, tmp_path):
    rng = random.Random(8)
    docs = [(i * 7 - 50, None if i % 11 == 3 else _text(rng, rng.randrange(0, 60))) for i in range(120)]
    rng.shuffle(docs)
    spark.createDataFrame(docs, "doc_id long, text string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in fingerprint_shift_report(spark, str(tmp_path)).collect()}
    docs = sorted((i, t or "") for i, t in docs)
    assert len(rows) == len(docs)
    for (i, text), (_, after) in zip(docs, docs[1:] + docs[:1]):
        half = len(text) // 2
        changed = text[: len(text) - half] + after[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert (rows[i].n_chars, rows[i].fingerprint) == (len(text), fingerprints(pa.array([text]))[0])
        assert rows[i].near_edited == containment(rows[i].fingerprint, fingerprints(pa.array([changed]))[0])


def test_single_document_follows_itself(spark, tmp_path):
    spark.createDataFrame([(5, "abcd")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = fingerprint_shift_report(spark, str(tmp_path)).collect()
    assert row.edited_sha256 == hashlib.sha256(b"abab").hexdigest() and row.near_next == 1.0
