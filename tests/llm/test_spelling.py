import random
import re
from collections import Counter

from dealscope.llm.spelling import spelling_variants


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _brute(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    rows, form = {}, {}
    for word, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if _near(word, other)]
        if near and -min(near)[0] >= 10 * n:
            form[word] = min(near)[1]
        rows[word] = (n, len(near))
    out = set()
    for word, (n, n_near) in rows.items():
        root = word
        while root in form:
            root = form[root]
        out.add((word, form.get(word), root, n, n_near, counts.get(form.get(word))))
    return out


def _texts():
    # Made-up words with made-up typing errors in them.
    rng = random.Random(8)
    letters = "abcdeéÉzZ"
    stems = ["".join(rng.choice(letters) for _ in range(rng.randrange(6, 13))) for _ in range(60)] + ["aaaaaaa", "aaaaaaaa", "aaaabaaa"]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([1, 3, 40, 400])
        for _ in range(6):
            at = rng.randrange(len(stem))
            changed = rng.choice([stem[:at] + stem[at + 1 :], stem[:at] + rng.choice(letters) + stem[at:], stem[:at] + rng.choice(letters) + stem[at + 1 :]])
            words += [changed] * rng.choice([1, 2, 3, 30])
            words += [changed[1:]] * rng.choice([0, 2])
    rng.shuffle(words)
    return [" ".join(words[i::40]) for i in range(40)] + [None, "", "12 ... _", "one-two" * 3]


def test_variants_equal_brute_force(spark):
    texts = _texts()
    got = spelling_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n int")).collect()
    assert len(got) == len({r.word for r in got})
    assert {tuple(r) for r in got} == _brute(texts)
    assert any(r.root not in (r.word, r.form) for r in got)


def test_chains_of_forms(spark):
    # Each word is ten times as frequent as the one before and one letter from it.
    chain = ["aaaaaaa", "aaaaaab", "aaaaabb", "aaaabbb", "aaabbbb"]
    text = " ".join(" ".join([w] * (2 * 10**i)) for i, w in enumerate(chain))
    assert {r.root for r in spelling_variants(spark.createDataFrame([(text,)], "text string")).collect()} == {chain[-1]}


def test_no_documents(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
