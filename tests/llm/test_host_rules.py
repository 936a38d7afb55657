import random
import re
from collections import Counter

from pyspark.sql import functions as F

from dealscope.llm.host_rules import beta_prior, host_rule_report, host_verdicts, judge, measure


def _brute(text):
    text = text or ""
    find = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    words = find(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if find(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated), len(lines))


def _texts():
    rng = random.Random(3)
    texts = [None, "", "\n", "one", "a\na\na", "a\r\na\n a\na \n\na", "x y z x y z", "é# $$ ü|ü\n \n "]
    for _ in range(150):
        lines = [" ".join(rng.choice(["to", "bé", "#", "a|b", "\t", "ß"]) for _ in range(rng.randrange(5))) for _ in range(rng.randrange(8))]
        texts.append("\n".join(lines))
    return texts + ["to be or " * 4000]


def test_measures_equal_brute_force(spark):
    texts = _texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.n_lines) for r in measure(df).collect()}
    assert got == {i: _brute(t) for i, t in enumerate(texts)}


def _page(i, good=True):
    words = " ".join(f"word{(i * 7919 + k) % 5003}" for k in range(60))
    return words if good else "buy now " * 40


def test_a_bad_host_takes_its_better_pages_along(spark):
    rows = [(i, "farm", _page(i, good=i % 10 == 0)) for i in range(200)]
    rows += [(1000 + i, f"site{i % 20}", _page(i, good=i % 25 != 0)) for i in range(1000)]
    # One bad page says little about a host.
    rows += [(5000, "new", _page(0, good=False)), (5004, "new", _page(4)), (5001, None, _page(1)), (5002, "", _page(2)), (5003, None, None)]
    verdict = {r.doc_id: r for r in judge(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert len(verdict) == len(rows)
    assert not any(verdict[i].kept for i in range(200))
    assert all(verdict[1000 + i].kept == (i % 25 != 0) for i in range(1000))
    assert verdict[5000].base_failed and verdict[5004].kept
    assert verdict[5001].kept and verdict[5002].kept and not verdict[5003].kept


def test_small_hosts_are_drawn_to_the_others(spark):
    rows = [(h, 100) for h in range(30)] + [(99, 2)]
    docs = [(str(h), 10 if k < n // 10 else 100) for h, n in rows for k in range(n)] + [("100", 10)]
    df = spark.createDataFrame(docs, "host string, n_words long").select("*", *[F.lit(0).alias(c) for c in ("n_repeat_words", "n_symbols", "n_dup_lines")], F.lit(1).alias("n_lines"), (F.col("n_words") * 5).alias("word_chars"))
    rates = {r.host: r.short_rate for r in host_verdicts(df, "host").collect()}
    assert abs(rates["0"] - 0.1) < 0.01
    assert 0.1 < rates["100"] < 0.2, "one failing document out of one"


def test_prior_follows_the_spread_of_hosts():
    def fit(hosts):
        return beta_prior(len(hosts), sum(n for _, n in hosts), sum(n * n for _, n in hosts), sum(k for k, _ in hosts), sum(k * k / n for k, n in hosts))

    rng = random.Random(1)
    drawn = []
    for _ in range(4000):
        p = rng.betavariate(2, 6)
        n = rng.choice([5, 20, 200])
        drawn.append((sum(rng.random() < p for _ in range(n)), n))
    mean, strength = fit(drawn)
    assert abs(mean - 0.25) < 0.02 and 6.5 < strength < 9.5
    assert fit([(1, 10)] * 50)[1] > 50
    assert fit([]) == (0.0, 1.0) or beta_prior(0, None, None, None, None) == (0.0, 1.0)


def test_report_has_every_document(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = host_rule_report(spark, small_dir).collect()
    assert len(rows) == docs.count() and all(r.kept == (not r.base_failed) for r in rows)


def test_no_documents(spark):
    assert judge(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
