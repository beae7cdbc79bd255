"""Declared schemas of the raw inputs and a reader for a folder of Parquet tables.

Each table is one Parquet file (or folder) named ``<table>.parquet`` inside a data
folder. Reading with a declared schema avoids inference jobs and makes a schema
drift fail loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USAGE_EVENTS_SCHEMA = T.StructType([
    T.StructField("row_seq", T.LongType()),
    T.StructField("id_for_vendor", T.StringType()),
    T.StructField("device_timestamp", T.StringType()),
    T.StructField("install_date", T.StringType()),
    T.StructField("subscription_date", T.StringType()),
    T.StructField("subscriber", T.IntegerType()),
    T.StructField("app_session_id", T.StringType()),
    T.StructField("feature_name", T.StringType()),
    T.StructField("usage_duration", T.DoubleType()),
    T.StructField("accepted", T.IntegerType()),
    T.StructField("device", T.StringType()),
    T.StructField("country", T.StringType()),
])

COUNTRY_INDICATOR_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("gdp_per_capita_ppp", T.DoubleType()),
])

STORES_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("geo", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("group", T.IntegerType()),
])

STORE_SALES_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("sku_category", T.IntegerType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("onpromotion", T.IntegerType()),
])

STORE_SALES_FUTURE_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("sku_category", T.IntegerType()),
    T.StructField("onpromotion", T.IntegerType()),
])

SCHEMAS = {
    "usage_events": USAGE_EVENTS_SCHEMA,
    "country_indicator": COUNTRY_INDICATOR_SCHEMA,
    "stores": STORES_SCHEMA,
    "store_sales": STORE_SALES_SCHEMA,
    "store_sales_future": STORE_SALES_FUTURE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
