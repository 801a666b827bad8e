"""CSV round trips and the training table built from CSV inputs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cartflow.plans.data import OrderData
from cartflow.sources.csv import CSV_FILES, read_csv_table, read_csv_tables, write_csv_table
from cartflow.sources.tables import read_table
from conftest import data_dir


def test_csv_round_trip_keeps_quotes_commas_and_gaps(spark):
    folder = tempfile.mkdtemp(prefix="cartflow-csv-")
    # made-up product names with quotes, commas, accents and stray spaces
    products = spark.createDataFrame(
        [(1, 'Milk, "whole"', 1, 1), (2, "  crème brûlée ", 2, None), (3, "x" * 300, 3, 3)],
        "product_id bigint, product_name string, aisle_id bigint, department_id bigint",
    )
    write_csv_table(products, f"{folder}/products")
    back = read_csv_table(spark, f"{folder}/products", "products")
    assert sorted(back.collect()) == sorted(products.collect())


def test_float_text_in_integer_column_and_nan_gap(spark):
    folder = tempfile.mkdtemp(prefix="cartflow-csv-")
    path = os.path.join(folder, "orders.csv")
    with open(path, "w") as f:
        f.write("order_number,order_id,user_id,eval_set,order_dow,order_hour_of_day,days_since_prior_order\n")
        f.write("1,10,5,prior,0,9.0,\n2,11,5,prior,1,10,15.0\n3,12,5,train,2,NA,NaN\n")
    orders = read_csv_table(spark, path, "shop_orders")
    rows = {r.order_id: r for r in orders.collect()}
    assert rows[10].order_hour_of_day == 9 and rows[11].days_since_prior_order == 15.0
    assert rows[12].days_since_prior_order is None and rows[12].order_hour_of_day is None
    assert rows[10].loaded_at is None


def test_training_table_from_csv_equals_parquet(spark):
    source = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="cartflow-csv-")
    for name, file in CSV_FILES.items():
        write_csv_table(read_table(spark, source, name), f"{folder}/{file}")
    from_csv = OrderData.from_tables(spark, read_csv_tables(spark, folder)).training
    from_parquet = OrderData(spark, source).training
    assert sorted(from_csv.collect()) == sorted(from_parquet.collect())
    assert from_csv.where(F.col("basket_size").isNull()).count() == 0


def test_csv_keeps_large_ids_line_breaks_and_decimals(spark, tmp_path):
    from cartflow.sources.csv import read_csv_table, write_csv_table

    rows = [(2**53 + 1, 'a "b",\nc', 1, 2), (9007199254740995, " x ", 3, None)]
    write_csv_table(spark.createDataFrame(rows, "product_id long, product_name string, aisle_id long, department_id long"), str(tmp_path / "p"))
    got = read_csv_table(spark, str(tmp_path / "p"), "products").collect()
    assert sorted((r.product_id, r.product_name, r.aisle_id, r.department_id) for r in got) == sorted(rows)
    (tmp_path / "q.csv").write_text("product_id,product_name,aisle_id\n9007199254740993.0,y,NaN\n")
    assert read_csv_table(spark, str(tmp_path / "q.csv"), "products").first()[:3] == (2**53 + 1, "y", None)


def test_one_large_file_of_order_lines_is_read_in_several_tasks(spark, tmp_path):
    path = tmp_path / "order_products__prior.csv"
    path.write_text("order_id,product_id,add_to_cart_order,reordered\n" + "".join(f"{i},7,1,0\n" for i in range(20000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        lines = read_csv_table(spark, str(path), "prior_lines")
        assert lines.rdd.getNumPartitions() > 1
        assert sorted(r.order_id for r in lines.collect()) == list(range(20000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
