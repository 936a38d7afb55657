import random
import re

from dealscope.llm.word_runs import collapse_runs


def _brute(text):
    """Runs by their definition: for each period, all stretches of words equal to those one period on."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, best = len(words), {}
    for period in range(1, n // 4 + 1):
        start = None
        for i in range(n - period + 1):
            if i < n - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i + period - start
                if length >= max(6, 4 * period):
                    best.setdefault((start, length), period)
                start = None
    runs = sorted((s, p, length) for (s, length), p in best.items())
    gone = {k for s, p, length in runs for k in range(s + p, s + length)}
    return len(words), [(s, length, p) for s, p, length in runs], " ".join(w for k, w in enumerate(words) if k not in gone)


def _texts():
    # Made-up texts that get stuck in loops of many lengths, inside each other and back to back.
    rng = random.Random(5)
    texts = [None, "", "  \n", "go " * 5, "go " * 6, "go\tgo\ngo  go go go", "a b " * 4, "a b a b a b a", "a a b " * 9 + "a a a a a a a b", "é x " * 8]
    for size in (2, 3, 8, 200):
        for _ in range(60):
            words = []
            while rng.random() < 0.85:
                loop = [f"w{rng.randrange(size)}" for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 30]))]
                words += (loop * 12)[: int(len(loop) * rng.choice([1, 1, 2, 3.5, 4, 4.4, 5, 9]))]
            texts.append(" ".join(words))
    inner = "x y x y x y x y x y z "
    texts += [(inner * 5 + "end ") * 6, "to " * 5000, " ".join(f"w{i}" for i in range(700)) + " ", " ".join(f"w{i}" for i in range(700)).join(["", " "] + [" "] * 4)]
    return texts


def test_runs_equal_brute_force(spark):
    texts = _texts()
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "id long, text string, period string")
    got = {r.id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed_text) for r in collapse_runs(df).collect()}
    assert got == {i: _brute(t) for i, t in enumerate(texts)}
    assert sum(len(runs) for _, runs, _ in got.values()) > 200


def test_one_text_of_a_long_loop(spark):
    loop = " ".join(f"w{i}" for i in range(5000))
    row = collapse_runs(spark.createDataFrame([(" ".join([loop] * 6),)], "text string")).first()
    assert [r.length for r in row.runs if r.start == 0] == [30_000]


def test_no_documents(spark):
    out = collapse_runs(spark.createDataFrame([], "id long, text string"))
    assert out.columns == ["id", "text", "n_words", "runs", "collapsed_text"] and out.count() == 0
