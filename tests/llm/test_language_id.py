import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from dealscope.llm.language_id import ORDER, CharacterModels, identify, keep_identified, language_report, train


def _grams(text):
    text = " " * (ORDER - 1) + text + " "
    return Counter(text[i : i + ORDER] for i in range(len(text) - ORDER + 1))


def test_probabilities_sum_to_one():
    models = CharacterModels({(l, g): n for l, t in (("a", "abab abba bab"), ("b", "cab bac abc")) for g, n in _grams(t).items()})
    letters = "abc "
    for context in ("aba", "  a", "bac", "zzz"):
        total = np.zeros(2)
        for x in letters:
            text = context.strip(" ") + x
            counts = models.cross_entropy(pa.array([text]))[0] * (len(text.strip()) + 1)
            assert np.isfinite(counts).all()
        # The next-letter distribution, straight from the tables.
        for x in letters + "?":
            gram, log_p = context + x, np.zeros(2)
            from dealscope.llm.words import window_names
            for n in range(ORDER, -1, -1):
                if n == 0:
                    log_p += models.back_off[0][0] + models.log_p[0][0]
                    break
                name = window_names(np.array([ord(c) for c in gram[-n:]], np.uint64), n)
                at, found = models._find(n, name)
                if found[0]:
                    log_p += models.log_p[n][at[0]]
                    break
                if n > 1:
                    at, found = models._find(n - 1, window_names(np.array([ord(c) for c in gram[-n:-1]], np.uint64), n - 1))
                    log_p += models.back_off[n - 1][at[0]] if found[0] else 0
            total += np.exp(log_p)
        assert np.allclose(total, 1, atol=1e-4), (context, total)


def test_odd_texts_have_defined_results(spark):
    rng = random.Random(1)
    say = lambda words: " ".join(rng.choice(words) for _ in range(80))
    rows = [(i, say(["der", "und", "schiff", "ö"]) if i % 2 else say(["the", "and", "ship", "of"]), "de" if i % 2 else "en") for i in range(200)]
    models = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = [(1, None, 7), (2, "", 7), (3, "12 !?", 7), (4, "the ship and the ship", 7), (5, "Das SCHIFF und der" * 4000, 7), (6, "жщ" * 500, 7), (6, "жщ" * 500, 7)]
    df = spark.createDataFrame(odd, "doc_id long, text string, score int")
    got = [(r.doc_id, r.lang_pred, r.rejected) for r in identify(df, models).orderBy("doc_id").collect()]
    assert got[:5] == [(1, "und", True), (2, "und", True), (3, "und", True), (4, "en", False), (5, "de", False)]
    assert got[5] == got[6] and got[5][2]
    kept = keep_identified(df, models)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == {4, 5}
    nothing = train(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in identify(df, nothing).collect()} == {"und"}


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = language_report(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text"), "doc_id").collect()
    held = [r for r in found if r.held_out and r.lang and r.text]
    right = sum(r.lang == r.lang_pred for r in held)
    assert len(held) > 100 and right / len(held) > 0.98
    assert sum(r.rejected for r in held) <= 0.01 * len(held)
    assert math.isclose(sum(r.score for r in held) / len(held), right / len(held), abs_tol=0.05)
