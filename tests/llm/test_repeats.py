import random
import re

from dealscope.llm.repeats import remove_repeats, repeat_report


def _brute(docs, width=13):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    rank = lambda i: (i is None, i or 0)
    oldest = {}
    for i, w in words:
        for k in range(len(w) - width + 1):
            name = tuple(w[k : k + width])
            oldest[name] = min(oldest.get(name, (True, 1)), rank(i))
    out = []
    for i, w in words:
        gone = set()
        for k in range(len(w) - width + 1):
            if oldest[tuple(w[k : k + width])] < rank(i):
                gone.update(range(k, k + width))
        out.append((str(i), len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


def _documents():
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(40)] + ["the", "of", "é", "the"]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passages = [say(rng.randrange(10, 60)) for _ in range(12)] + ["go " * 30, "la la " * 5 + say(12), "a b " * 15, "x " * 12 + "y"]
    docs = []
    for i in range(260):
        pieces = [say(rng.randrange(0, 40)) if rng.random() < 0.6 else rng.choice(passages) for _ in range(rng.randrange(0, 6))]
        docs.append((i * 3, "  ".join(pieces)))
    docs += [(1000 + i, docs[4 * i][1]) for i in range(30)]
    docs += [(7, None), (8, ""), (10, passages[0]), (10, passages[0]), (None, passages[1]), (None, passages[1] + "\n" + say(20)), (2000, " ".join(t for _, t in docs))]
    return docs


def test_removal_equals_brute_force(spark):
    docs = _documents()
    df = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, home int")
    got = sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(df).collect())
    assert got == _brute(docs)


def test_empty_and_single(spark):
    df = spark.createDataFrame([(1, "a b c " * 30)], "doc_id long, text string")
    assert remove_repeats(df.limit(0)).count() == 0
    assert [r.n_removed for r in remove_repeats(df).collect()] == [0]


def test_documents_move_once(spark, small_dir):
    report = repeat_report(spark, small_dir)
    assert report.count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()
