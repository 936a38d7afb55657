"""Win-probability model: learns a planted signal, never worse than the base rate."""

import os


from dealscope import jobs
from dealscope.operators import win_model


def test_learns_planted_signal(spark):
    # Made-up closed deals: Energy deals are mostly won, Mining deals mostly lost.
    rows = []
    for i in range(400):
        sector = "Energy" if i % 2 else "Mining"
        won = (i % 10 != 1) if sector == "Energy" else (i % 10 == 0)
        rows.append((str(i), f"d{i}", sector, "Closed Won" if won else "Closed Lost", 1000.0 + i, None, None, None, None))
    rows += [("o1", "open energy", "Energy", "Proposal", 10.0, None, None, None, None),
             ("o2", "open mining", "Mining", "Proposal", 10.0, None, None, None, None)]
    deals = spark.createDataFrame(
        rows,
        "item_id string, name string, sector string, deal_stage string, deal_value double, closure_probability string, "
        "product_deal string, created_date timestamp, tentative_close_date timestamp",
    )
    model_loss, base_loss = win_model.holdout_log_loss(deals, reg=0.01)
    # 80% / 20% win rates: the best possible loss is about 0.50 against 0.69 for the base rate.
    assert model_loss < 0.85 * base_loss
    scored = {r.item_id: r.win_probability for r in win_model.win_probability_model(deals, reg=0.01).collect()}
    assert set(scored) == {"o1", "o2"} and scored["o1"] > 0.65 > 0.35 > scored["o2"]


def test_actual_close_dates_are_not_used(spark, data_root):
    deals = jobs._deals(spark, os.path.join(data_root, "sf0.001"))
    assert "close_date" not in {c for c in win_model.features(deals.drop("close_date")).columns}


def test_boards_without_a_signal_stay_at_the_base_rate(spark, data_root):
    # The generated boards draw outcomes at random, so there is nothing to gain; scores must not pretend otherwise.
    deals = jobs._deals(spark, os.path.join(data_root, "sf0.01"))
    model_loss, base_loss = win_model.holdout_log_loss(deals)
    assert abs(model_loss - base_loss) < 0.01 * base_loss
