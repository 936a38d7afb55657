from collections import Counter
from fractions import Fraction
from itertools import islice

import pytest

from dealscope.llm.mixing import mix, mixture_plan, schedule


WEIGHTS = [
    [1],
    [1000, 617, 333, 61],
    [0.1, 0.2, 0.3, 1e-9],
    [(i % 7 + 1) ** 2 for i in range(60)],
    [1] * 900,
    [250] + [1] * 500,
    [0.5**i for i in range(30)],
    [1 / (i + 1) for i in range(300)],
]


@pytest.mark.parametrize("weights", WEIGHTS)
def test_no_source_is_ever_a_block_away_from_its_exact_share(weights):
    exact = [Fraction(w) for w in weights]
    shares = [w / sum(exact) for w in exact]
    seen = [0] * len(weights)
    for slot, (k, i) in enumerate(islice(schedule(weights, [10**9] * len(weights)), 100_000)):
        assert i == seen[k]
        # Before and after each of its blocks a source is furthest from its share.
        assert abs(i - slot * shares[k]) < 1 and abs(i + 1 - (slot + 1) * shares[k]) < 1
        seen[k] += 1
    assert all(abs(n - 100_000 * s) < 1 for n, s in zip(seen, shares))


def test_shares_stay_exact_over_millions_of_slots():
    weights, length = [1000, 617, 333, 61], 3_000_000
    seen = Counter(k for k, _ in islice(schedule(weights, [10**9] * 4), length))
    assert all(abs(seen[k] - Fraction(length * w, sum(weights))) < 1 for k, w in enumerate(weights))


def test_every_document_is_used_and_shares_hold(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 5}", "x") for i in range(6000)] + [(i, None, "x") for i in range(200)] + [(1, "twice", "x")] * 30
    df = spark.createDataFrame(rows, "doc_id long, source string, epoch string")
    weights = {"big": 4, "s0": 2, "s1": 1, "s2": 1, "s3": 1, "s4": 1, None: 1, "twice": 0.05}
    out = mix(df, weights, block=10)
    assert out.columns == ["doc_id", "source", "mix_slot", "epoch"]
    got = out.collect()
    assert Counter((r.doc_id, r.source) for r in got if r.epoch == 0) == Counter((a, b) for a, b, _ in rows)
    assert len({r.source for r in got if r.epoch == 0}) == 8
    by_slot = {}
    for r in got:
        by_slot.setdefault(r.mix_slot, set()).add(r.source)
    assert sorted(by_slot) == list(range(len(by_slot))) and all(len(x) == 1 for x in by_slot.values())
    total = sum(weights.values())
    blocks = Counter(next(iter(x)) for x in by_slot.values())
    assert all(abs(blocks[k] - len(by_slot) * w / total) < 1 for k, w in weights.items())


def test_odd_tables(spark, small_dir):
    empty = spark.createDataFrame([], "doc_id long, source string")
    assert mix(empty).count() == 0
    one = spark.createDataFrame([(None, None)], "doc_id long, source string")
    assert [(r.mix_slot, r.epoch) for r in mix(one).collect()] == [(0, 0)]
    with pytest.raises(ValueError):
        mix(one, {"a": 1})
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert mixture_plan(spark, small_dir).where("epoch = 0").count() == docs.count()


def test_small_sources_are_not_repeated_beyond_their_weight(spark):
    df = spark.range(60_010).selectExpr("id as doc_id", "if(id < 60000, 'big', 'small') as source")
    times = mix(df, {"big": 60_000, "small": 30}).where("source = 'small'").groupBy("doc_id").count().collect()
    assert len(times) == 10 and all(1 <= r["count"] <= 3 for r in times)
