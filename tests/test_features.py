"""Exact values of the feature and label operators on small hand-built tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartflow.operators import cleaning, features
from cartflow.operators.sequence import global_positions, next_in_group
from cartflow.plans.data import OrderData
from conftest import data_dir

ORDERS_DDL = (
    "order_id bigint, user_id bigint, eval_set string, order_number int, order_dow int, order_hour_of_day int, "
    "days_since_prior_order double, loaded_at timestamp"
)
LINES_DDL = "order_id bigint, product_id bigint, add_to_cart_order int, reordered int"


def _orders(spark, rows):
    return spark.createDataFrame(
        [(o, u, "prior", n, d, h, g, None) for o, u, n, d, h, g in rows], ORDERS_DDL
    )


def _lines(spark, rows):
    return spark.createDataFrame([(o, p, i + 1, r) for i, (o, p, r) in enumerate(rows)], LINES_DDL)


@pytest.fixture()
def edge_case(spark):
    orders = _orders(spark, [
        (103, 1, 3, 6, 18, 7.0), (101, 1, 1, 0, 9, None), (102, 1, 2, 6, 9, 6.0),
        (201, 2, 1, 1, 10, None), (202, 2, 2, 1, 15, 0.0), (203, 2, 3, 3, 10, 30.0),
        (305, 3, 5, 2, 8, 12.0), (401, 4, 1, 0, 23, None),
    ])
    prior = _lines(spark, [(101, 1, 0), (101, 2, 0), (102, 1, 1), (102, 1, 1), (201, 3, 0), (202, 3, 1),
                           (202, 99, 0), (305, 4, 0), (999, 1, 0)])
    train = _lines(spark, [(103, 3, 0)])
    products = spark.createDataFrame([(1, "a", 1, 1), (2, "b", 1, 1), (3, "c", 2, 2), (4, "d", 9, 9)],
                                     "product_id bigint, product_name string, aisle_id bigint, department_id bigint")
    aisles = spark.createDataFrame([(1, "fruit"), (2, "milk")], "aisle_id bigint, aisle string")
    departments = spark.createDataFrame([(1, "produce"), (2, "dairy")], "department_id bigint, department string")
    typed = cleaning.typed_orders(orders)
    items = cleaning.order_items(prior, train)
    catalog = features.product_catalog(products, aisles, departments)
    with_basket = features.orders_with_basket(cleaning.clean_orders(typed), features.basket_size(items))
    diversity = features.department_diversity(features.order_departments(items, catalog), typed)
    user_feats = features.user_features(features.user_order_stats(with_basket), diversity)
    labeled = features.label_orders(with_basket)
    return with_basket, user_feats, labeled, features.assemble_training_table(labeled, user_feats)


def test_edge_case_baskets_and_labels(edge_case):
    with_basket, _, labeled, _ = edge_case
    baskets = {r.order_id: r.basket_size for r in with_basket.collect()}
    assert baskets == {103: 1, 101: 2, 102: 2, 201: 1, 202: 2, 203: None, 305: 1, 401: None}
    labels = {r.order_id: r.label_within7days for r in labeled.collect()}
    assert labels == {103: 0, 101: 1, 102: 0, 201: 1, 202: 0, 203: 0, 305: 0, 401: 0}


def test_edge_case_user_features(edge_case):
    _, user_feats, _, _ = edge_case
    got = {r.user_id: (r.avg_days_between_orders, r.total_orders, r.avg_basket_size, r.unique_departments)
           for r in user_feats.collect()}
    assert got[1][0] == pytest.approx(13 / 3) and got[1][1:3] == (3, pytest.approx(5 / 3)) and got[1][3] == 2
    assert got[2] == (10.0, 3, 1.5, 1)
    assert got[3] == (12.0, 5, 1.0, 0)
    assert got[4] == (0.0, 1, None, None)


def test_edge_case_training_rows(edge_case):
    _, _, _, training = edge_case
    assert sorted(r.order_id for r in training.collect()) == [101, 102, 103, 201, 202, 305]


def test_nan_gap_is_missing_and_copies_collapse(spark):
    orders = _orders(spark, [(1, 1, 1, 0, 1, float("nan")), (1, 1, 1, 0, 1, float("nan")), (2, 1, 2, 0, 1, 4.0)])
    typed = cleaning.typed_orders(orders)
    assert typed.count() == 2
    assert typed.where(F.col("days_since_prior_order").isNull()).count() == 1
    assert cleaning.clean_orders(typed).where(F.col("days_since_prior_order") == 0.0).count() == 1


def test_next_in_group_matches_plain_window_across_blocks(spark):
    import random

    rnd = random.Random(7)
    rows = []
    oid = 0
    for user in [1, 2, 3, None]:
        numbers = sorted(rnd.sample(range(1, 60), 25))
        for n in numbers:
            oid += 1
            rows.append((oid, user, n, float(rnd.randint(0, 30))))
            if rnd.random() < 0.1:  # two orders sharing a number, ordered by id
                oid += 1
                rows.append((oid, user, n, float(rnd.randint(0, 30))))
    df = spark.createDataFrame(rows, "order_id bigint, user_id bigint, order_number int, gap double")
    got = {r.order_id: r.nxt for r in next_in_group(df, "user_id", ["order_number", "order_id"], "gap", "nxt", block_size=4).collect()}
    expected = {}
    for user in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == user), key=lambda r: (r[2], r[0]))
        for a, b in zip(mine, mine[1:] + [None]):
            expected[a[0]] = None if (user is None or b is None) else b[3]
    assert got == expected


def test_global_positions_are_consecutive(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("g")).repartition(7)
    out = global_positions(df, [F.col("g").asc(), F.col("k").asc()], "pos").collect()
    ordered = sorted(out, key=lambda r: (r.g, r.k))
    assert [r.pos for r in ordered] == list(range(1, 5001))


def test_next_in_group_with_one_shopper_holding_a_third_of_orders(spark):
    # made-up histories: shopper 1 places 9,000 of 27,000 orders
    heavy = spark.range(0, 9000).select(
        F.col("id").alias("order_id"), F.lit(1).cast("long").alias("user_id"),
        (F.col("id") + 1).cast("int").alias("order_number"), (F.col("id") % 31).cast("double").alias("gap"),
    )
    light = spark.range(9000, 27000).select(
        F.col("id").alias("order_id"), (F.col("id") % 900 + 2).alias("user_id"),
        (F.col("id") / 900).cast("int").alias("order_number"), (F.col("id") % 17).cast("double").alias("gap"),
    )
    df = heavy.unionByName(light)
    out = next_in_group(df, "user_id", ["order_number", "order_id"], "gap", "nxt", block_size=512)
    got = out.toPandas().sort_values(["user_id", "order_number", "order_id"])
    expected = got.groupby("user_id")["gap"].shift(-1)
    assert got["nxt"].isna().sum() == 901
    assert (got["nxt"].fillna(-1) == expected.fillna(-1)).all()
    blocks = df.groupBy("user_id", F.floor(F.col("order_number") / 512)).count().agg(F.max("count")).first()[0]
    assert blocks <= 512


def test_hot_key_split_join_equals_plain_join(spark):
    from cartflow.operators.joins import lookup_join

    # made-up lines: product 7 on a third of them, one product missing from the catalogue
    lines = spark.range(0, 6000).select(
        F.col("id").alias("line"), F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 50).alias("product_id")
    ).unionByName(spark.createDataFrame([(99999, None), (99998, 12345)], "line long, product_id long"))
    catalog = spark.range(0, 50).select(F.col("id").alias("product_id"), (F.col("id") % 4).alias("department"))
    split = lookup_join(lines, catalog, "product_id", hot_share=0.05)
    plain = lines.join(catalog, "product_id", "left")
    assert sorted(split.select("line", "department").collect()) == sorted(plain.select("line", "department").collect())


def test_lines_join_small_lookups_without_a_shuffle_by_product(spark):
    named = OrderData(spark, data_dir("sf0.01")).named_lines
    plan = named._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(product_id" not in plan


def test_names_join_lines_after_their_shopper(spark):
    plan = OrderData(spark, data_dir("sf0.01")).items_with_category._jdf.queryExecution().executedPlan().toString()
    # the joins nearest the output come first
    assert plan.index("Join [department_id") < plan.index("Join [order_id")
