import random
import re

import pyarrow as pa

from dealscope.llm.decontaminate import TestSuffixes, benchmark_matches, contamination_report, is_contaminated, remove_contaminated
from dealscope.llm.words import NOT_ALPHANUMERIC, Words


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute(text, items, width=13):
    words, hit, found = _words(text), set(), set()
    for item, passage in items:
        item_words = _words(passage)
        length = min(width, len(item_words))
        windows = {tuple(item_words[i : i + length]) for i in range(len(item_words) - length + 1)} if length else set()
        for i in range(len(words) - length + 1):
            if tuple(words[i : i + length]) in windows:
                hit.update(range(i, i + length))
                found.add(str(item))
    return len(words), len(hit), found


def _tables():
    rng = random.Random(5)
    vocabulary = ["ab", "Cd", "é1", "x", "run", "über"]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(1, say(30)), (2, say(13)), (3, "only, two"), (4, ""), (5, None), (6, say(40)), (6, say(15)), (7, "a " * 20)]
    docs = [(i, say(rng.randrange(60))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "... !"), (103, items[0][1] + " tail"), (103, items[0][1] + " tail"), (104, "x" + items[5][1]),
             (105, "Only two"), (106, "a " * 60), (107, say(5000) + " " + items[5][1].upper().replace("É", "é").replace("Ü", "ü"))]
    return docs, items


def test_matches_equal_brute_force(spark):
    docs, items = _tables()
    d = spark.createDataFrame([(*r, "mine") for r in docs], "doc_id long, text string, n_hit string")
    b = spark.createDataFrame(items, "item_id long, text string")
    for block in (10**9, 150):
        rows = benchmark_matches(d, b, block_bytes=block).collect()
        assert len(rows) == len(docs)
        for r in rows:
            assert (r.n_words, r.n_hit, {m.item_id for m in r.matches}) == _brute(r.text, items), r.text
            assert sum(s.words for s in r.spans) == r.n_hit
            for m in r.matches:
                assert any(_words(r.text)[m.word : m.word + m.words] == _words(t)[m.item_word : m.item_word + m.words] for i, t in items if str(i) == m.item_id)


def test_repeated_phrases_are_not_paired_with_each_other():
    phrase = "one two three four five six seven eight nine ten eleven twelve thirteen "
    suffixes = TestSuffixes([str(i) for i in range(500)], [phrase + f"item{i}" for i in range(500)], 13)
    hit, found = suffixes.search(Words(pa.array([phrase * 200, "none", phrase]), NOT_ALPHANUMERIC, lower=True))
    assert hit.sum() == 13 * 201 and len(found) == 1000
    circle = TestSuffixes(["a"], ["go " * 400], 13)
    hit, found = circle.search(Words(pa.array(["go " * 4000]), NOT_ALPHANUMERIC, lower=True))
    assert hit.all() and len(found) == 388


def test_removal_keeps_columns_and_clean_documents(spark):
    docs, items = _tables()
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    kept = {r.doc_id for r in remove_contaminated(d, b).collect()}
    bad = {i for i, t in docs if (x := _brute(t, items))[1] and 20 * x[1] >= x[0]}
    assert kept == {i for i, _ in docs} - bad
    assert remove_contaminated(d, b.limit(0)).count() == len(docs)
    assert remove_contaminated(d.limit(0), b).count() == 0


def test_report_over_tables(spark, small_dir):
    out = contamination_report(spark, small_dir)
    assert out.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert 0 < out.where("contaminated").count() < out.count()
    assert out.where(is_contaminated() != out.contaminated).count() == 0
