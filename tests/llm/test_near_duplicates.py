import random
import re

import numpy as np
import pytest
from dealscope.llm.components import components
from dealscope.llm.near_duplicates import Sizes, differing_bits, drop_near_duplicates, fine_sketches, near_duplicates, part_keys, spare_keys


def _sets(docs, width):
    out = []
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out.append((i, {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()))
    return out


def _brute(docs, width=4, percent=85):
    sets = _sets(docs, width)
    root = {i: i for i, _ in docs}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for k, (i, one) in enumerate(sets):
        for j, other in sets[:k]:
            if one and other and 100 * len(one & other) >= percent * len(one | other):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets}


def _documents(seed, n):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)]
    say = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    bases = [say(rng.choice([1, 2, 3, 5, 7, 9, 12, 20, 45, 150, 400])) for _ in range(n // 8)]
    docs = []
    for i in range(n):
        words = list(rng.choice(bases[: 3 if i % 3 else None]))
        for _ in range(rng.randrange(0, 2 + len(words) // 25)):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(0, 3)] = say(rng.randrange(0, 3))
        docs.append((i * 2 + 1, " ".join(words).upper() if i % 5 == 0 else "\n".join(words)))
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_groups_equal_brute_force(spark, width, percent):
    docs = [*_documents(width, 500), (5000, None), (5002, ""), (5004, " \n")]
    df = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, component_id int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, width=width, percent=percent).collect()}
    want = _brute(docs, width, percent)
    assert len({c for _, c in want.values()}) > 50
    assert got == want


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = [(3, text, "x"), (1, text + " end", "y"), (1, text + " end", "y"), (2, "another", "x"), (None, text, "n"), (None, None, "n"), (9, None, "n"), (8, None, "n")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "8", "9", "None", "None"]
    assert drop_near_duplicates(df.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 300)]
    star = [(1000, 1001 + i) for i in range(200)]
    rng = random.Random(1)
    links = chain + star + [(2000, 2000), (3001, 3000), (3000, 3001)]
    rng.shuffle(links)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1201)} | {3000: 3000, 3001: 3000}


def test_fine_sketches_never_exceed_the_real_difference():
    rng = np.random.default_rng(5)
    for size, other, common in ((40, 37, 30), (500, 520, 470), (130, 127, 0), (1, 1, 1), (64, 65, 64)):
        pool = rng.integers(0, 2**63, size + other - common).astype(np.uint64)
        sets = pool[:size], pool[size - common :]
        one, two = fine_sketches(np.concatenate(sets), np.array([size, other]))
        differ = size + other - 2 * common
        assert differing_bits(one, two) <= differ
        assert differ < 100 or differing_bits(one, two) > differ / 3


def _all_keys(sets, sizes, level):
    """Each set's keys at a level, and how many of them it can spare."""
    counts = np.array([len(s) for s in sets])
    names = np.concatenate([np.sort(s) for s in sets])
    at = np.full(len(sets), level)
    keys, owner = part_keys(names, counts, at, sizes)
    return [set(keys[owner == k].tolist()) for k in range(len(sets))], spare_keys(names, counts, at, sizes)


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_more_keys_than_they_spare_and_others_none(percent):
    rng, sizes = np.random.default_rng(percent), Sizes(percent)
    for size in (30, 90, 221, 230, 250, 700, 1500):
        differ = int(sizes.most_different(np.array(2 * size)))
        pool = rng.integers(0, 2**63, 3 * size).astype(np.uint64) * np.uint64(2)
        one, near, other = pool[:size], pool[differ // 2 : size + differ // 2], pool[2 * size :]
        for level in (int(sizes.band(np.array(size))), int(sizes.band(np.array(size))) + 1):
            (a, b, c), spare = _all_keys([one, near, other], sizes, level)
            assert len(a & b) > max(spare[:2])
            if size > 200:
                assert not a & c
