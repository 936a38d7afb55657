import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dealscope.llm.lm_scoring import EVEN_SHARE, OWN_SHARE, PAIR_SHARE, score, train

DOCS = [("a b a b", True), ("a c a", True), ("b a c c", False), ("c b", False), ("a a b c", None), (None, True)]


def losses(text, docs):
    """Mean loss of a text under both models, counted word by word."""
    texts = [(t.split(), kind) for t, kind in docs if t]
    common = Counter(w for words, _ in texts for w in words)
    out = []
    for kind in (True, False):
        single, pairs, contexts = Counter(), Counter(), Counter()
        for words, k in texts:
            if k is kind:
                single.update(words)
                contexts.update(["^", *words])
                pairs.update(zip(["^", *words], words))
        loss = 0
        for v, w in zip(["^", *text.split()], text.split()):
            p = (1 - EVEN_SHARE) * common[w] / common.total() + EVEN_SHARE / (len(common) + 1)
            p = OWN_SHARE * single[w] / single.total() + (1 - OWN_SHARE) * p
            if contexts[v]:
                p = PAIR_SHARE * pairs[v, w] / contexts[v] + (1 - PAIR_SHARE) * p
            loss -= math.log(p)
        out.append(loss / len(text.split()))
    return out


def test_new_texts_match_losses_counted_word_by_word(spark):
    models = train(spark.createDataFrame(DOCS, "text string, chosen boolean"))
    texts = ["a b", "c c a b", "new a", "b"]
    rows = {r.text: r for r in score(spark.createDataFrame([(t,) for t in texts], "text string"), models).collect()}
    for t in texts:
        assert [rows[t].target_loss, rows[t].background_loss] == pytest.approx(losses(t, DOCS))


def test_no_document_counts_in_the_models_that_score_it(spark):
    docs = spark.createDataFrame(DOCS, "text string, chosen boolean")
    for r in score(docs, train(docs), chosen="chosen").where("n_words > 0").collect():
        others = [d for d in DOCS if d[0] != r.text]
        assert [r.target_loss, r.background_loss] == pytest.approx(losses(r.text, others))


def test_probabilities_add_up_to_one(spark):
    # Every word and one never seen, after the same first word.
    models = train(spark.createDataFrame(DOCS, "text string, chosen boolean"))
    rows = score(spark.createDataFrame([(f"a {w}".strip(),) for w in ("", "a", "b", "c", "new")], "text string"), models).collect()
    for column, ends in (("target_loss", 1 / 4), ("background_loss", 0)):
        whole = {r.text: math.exp(-r[column] * r.n_words) for r in rows}
        first = whole.pop("a")
        assert sum(whole.values()) / first + PAIR_SHARE * ends == pytest.approx(1)


def test_score_tells_quality_and_word_order(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    marked = docs.join(labels, "doc_id", "left").withColumn("chosen", F.expr("if(doc_id % 3 = 0, null, quality = 1)"))
    held_out = marked.where("doc_id % 3 = 0 and quality is not null").select("doc_id", "text", "quality", "chosen")
    models = train(marked)
    rows = score(held_out, models, chosen="chosen").where("n_words > 20").collect()
    good, bad = ([r.loss_difference for r in rows if r.quality == q] for q in (1, 0))
    rng = random.Random(1)
    assert sum(rng.choice(good) < rng.choice(bad) for _ in range(4000)) / 4000 > 0.97
    jumbled = []
    for r in rows:
        if r.quality == 1:
            words = r.text.split()
            rng.shuffle(words)
            jumbled.append((r.doc_id, " ".join(words), None))
    # The jumbled text holds the document's own words, which are left out for it too.
    again = {r.doc_id: r.loss_difference for r in score(spark.createDataFrame(jumbled, "doc_id long, text string, chosen boolean"), models).collect()}
    worse = [again[r.doc_id] > r.loss_difference for r in rows if r.quality == 1]
    assert sum(worse) / len(worse) > 0.9


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, True), (2, " \n", True), (3, "x " * 100000, False), (3, "x", None)], "n_words int, text string, chosen boolean")
    rows = score(docs, train(docs), chosen="chosen").collect()
    assert sorted(r.n_words for r in rows) == [0, 0, 1, 100000]
    assert all((r.loss_difference is None) == (r.n_words == 0) for r in rows)
    assert score(docs.limit(0), train(docs.limit(0))).count() == 0


def test_counts_stay_exact_with_millions_of_pairs(spark):
    # Made up for this test: 3 million different pairs beside one text whose counts are known.
    noise = spark.range(3000).selectExpr("concat_ws(' ', transform(sequence(1, 1000), i -> concat('w', id * 1000 + i))) as text", "false as chosen")
    known = spark.createDataFrame([("left right", True)] * 6, "text string, chosen boolean")
    (row,) = score(known.limit(1), train(noise.union(known))).collect()
    common = (1 - EVEN_SHARE) * 6 / 3_000_012 + EVEN_SHARE / 3_000_003
    seen = PAIR_SHARE + (1 - PAIR_SHARE) * (OWN_SHARE / 2 + (1 - OWN_SHARE) * common)
    assert row.target_loss == pytest.approx(-math.log(seen), rel=1e-6)
    start = (1 - PAIR_SHARE) * (1 - OWN_SHARE) * common
    after_unseen = (1 - OWN_SHARE) * common
    assert row.background_loss == pytest.approx(-(math.log(start) + math.log(after_unseen)) / 2, rel=1e-6)
