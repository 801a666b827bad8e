"""Read the raw tables from headed CSV files, as exported by many order systems.

Every column is read as text and cast by header name, so column order in the file does
not matter and an integer column holding ``15.0`` is not silently nulled. Quotes are
escaped by doubling (``""``), which keeps product names with commas and quotes intact.
``NaN`` and ``NA`` in a numeric column read as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.sources.tables import SCHEMAS

# File name of each raw table in a CSV export folder.
CSV_FILES = {
    "shop_orders": "orders.csv",
    "prior_lines": "order_products__prior.csv",
    "train_lines": "order_products__train.csv",
    "products": "products.csv",
    "aisles": "aisles.csv",
    "departments": "departments.csv",
}

# Tables with names, which may hold line breaks. Spark can't split their files over tasks.
NAMED_TABLES = {"products", "aisles", "departments"}

MISSING_TEXT = ["", "NA", "NaN", "nan", "null"]


def _typed(col: str, dtype: T.DataType):
    text = F.trim(F.col(col))
    missing = text.isin(MISSING_TEXT) | text.isNull()
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        # Whole numbers are read as they stand; a decimal detour keeps every digit of "15.0".
        value = F.coalesce(text.try_cast(dtype), F.floor(text.try_cast("decimal(38,10)")).cast(dtype))
    elif isinstance(dtype, T.DoubleType):
        value = text.cast("double")
    elif isinstance(dtype, T.TimestampType):
        value = text.cast("timestamp")
    else:
        return F.col(col)
    return F.when(missing, F.lit(None).cast(dtype)).otherwise(value)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one headed CSV file (or folder of parts) into the declared schema of ``name``.

    Declared columns missing from the file become null columns; extra columns pass through.
    Files of orders and order lines must hold one row per line of text.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", name in NAMED_TABLES)
        .option("nullValue", "\0")  # only an unquoted empty field is null; "" is an empty text
        .option("inferSchema", False)
        .csv(path)
    )
    schema = SCHEMAS[name]
    declared = []
    for field in schema.fields:
        if field.name in raw.columns:
            declared.append(_typed(field.name, field.dataType).alias(field.name))
        else:
            declared.append(F.lit(None).cast(field.dataType).alias(field.name))
    extras = [c for c in raw.columns if c not in schema.fieldNames()]
    return raw.select(*declared, *extras)


def read_csv_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six raw tables of a CSV export folder, by table name."""
    return {name: read_csv_table(spark, f"{folder.rstrip('/')}/{file}", name) for name, file in CSV_FILES.items()}


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a table as headed CSV with doubled-quote escaping (a folder of parts)."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
