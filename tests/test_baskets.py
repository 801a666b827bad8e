"""Forecasts of repeat purchases against a plain count and an independent fit."""

import random

import numpy as np
import pytest

from cartflow.config import LABEL
from cartflow.plans import baskets
from conftest import data_dir


def plain(orders, lines):
    """(order, product) -> (times bought, share, orders since, label), by looking through each history."""
    products = {}
    for order, product in lines:
        if product is not None:
            products.setdefault(order, set()).add(product)
    found = {}
    for order, user, number, kind in orders:
        if user is None or kind == "prior":
            continue
        history = [o for n, o in sorted((n, o) for o, u, n, _ in orders if u == user) if (n, o) < (number, order)]
        own = products.get(order)
        for product in {p for o in history for p in products.get(o, ())}:
            held = [i for i, o in enumerate(history) if product in products.get(o, ())]
            label = None if own is None else int(product in own)
            found[order, product] = (len(held), len(held) / len(history), len(history) - held[-1], label)
    return found


def test_candidates_equal_a_search_of_each_history(spark):
    rng = random.Random(3)
    # Made-up orders with equal order numbers, several latest orders, and orders without a shopper.
    orders = [(i, rng.choice([None, 1, 2, 3, 4]), rng.randint(1, 12), rng.choice(["prior", "prior", "prior", "train", "test"])) for i in range(80)]
    lines = [(rng.randint(0, 90), rng.choice([None, *range(6)])) for _ in range(200)]
    table = spark.createDataFrame(orders, "order_id long, user_id long, order_number int, eval_set string")
    found = baskets.repeat_candidates(table, spark.createDataFrame(lines, "order_id long, product_id long")).collect()
    got = {(r.order_id, r.product_id): (r.times_bought, r.buy_share, r.orders_since, r[LABEL]) for r in found}
    assert len(got) == len(found) and got == plain(orders, lines)


def test_chances_minimise_the_penalised_loss(spark):
    rng = np.random.default_rng(1)
    x = np.c_[rng.integers(1, 9, 300), rng.random(300), rng.integers(1, 20, 300)].astype(float)
    y = (rng.random(300) < 1 / (1 + np.exp(2 - 3 * x[:, 1]))).astype(int)
    rows = [(i, *map(float, v), int(label)) for i, (v, label) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, f"order_id long, times_bought double, buy_share double, orders_since double, {LABEL} int")
    p = np.array([r.y_prob for r in baskets.with_chances(df, df).orderBy("order_id").collect()])
    z = np.log(p / (1 - p))
    w = np.linalg.lstsq(np.c_[x, np.ones(300)], z, rcond=None)[0]
    assert np.abs(np.append(w[:3], 0) + np.c_[x, np.ones(300)].T @ (p - y)).max() < 1e-3
    assert baskets.with_chances(df, df.where(f"{LABEL} = 0")).where("y_prob is not null").count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_only_orders_without_lines_are_forecast(spark, scale):
    found = baskets.next_basket_forecast(spark, data_dir(scale)).toPandas()
    assert len(found) and not found.duplicated(["order_id", "product_id"]).any()
    assert found.buy_share.between(0, 1).all() and found.y_prob.dropna().between(0, 1).all()
