"""Typed readers for the four raw extracts.

Each extract is read by column name with its declared schema, never inferred.
Every row also carries ``_ord``, its position in file order: a struct of the
file path and the row's stored index in that file (Parquet exposes the index as
``_metadata.row_index``).  Ordering by ``_ord`` reproduces "files by name, rows
by stored position" exactly, with no driver-side bookkeeping and no dependence
on how Spark splits the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_unique_id", T.StringType()),
    T.StructField("customer_zip_code_prefix", T.StringType()),
    T.StructField("customer_city", T.StringType()),
    T.StructField("customer_state", T.StringType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_category_name", T.StringType()),
    T.StructField("product_name_length", T.IntegerType()),
    T.StructField("product_description_length", T.IntegerType()),
    T.StructField("product_photos_qty", T.IntegerType()),
    T.StructField("product_weight_g", T.DoubleType()),
    T.StructField("product_length_cm", T.DoubleType()),
    T.StructField("product_height_cm", T.DoubleType()),
    T.StructField("product_width_cm", T.DoubleType()),
])

ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_purchase_timestamp", T.StringType()),
    T.StructField("order_approved_at", T.StringType()),
    T.StructField("order_delivered_carrier_date", T.StringType()),
    T.StructField("order_delivered_customer_date", T.StringType()),
    T.StructField("order_estimated_delivery_date", T.StringType()),
])

ORDER_ITEMS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_item_id", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("shipping_limit_date", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("freight_value", T.DoubleType()),
])

# The four extracts, keyed by the name their files carry.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "shop_orders": ORDERS_SCHEMA,
    "order_items": ORDER_ITEMS_SCHEMA,
}

RAW_TABLES = tuple(RAW_SCHEMAS)

ORDER_COLUMN = "_ord"


def raw_path(source_dir: str, table: str) -> str:
    """Location of one extract: a Parquet file or folder named after the table."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def normalize_missing(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Store empty text and NaN as null, the two spellings of "missing" in the extracts.

    Text of spaces only is a value and is kept.
    """
    wanted = set(columns) if columns is not None else None
    exprs = []
    for field in df.schema.fields:
        col = F.col(field.name)
        if wanted is not None and field.name not in wanted:
            exprs.append(col)
        elif isinstance(field.dataType, T.StringType):
            exprs.append(F.nullif(col, F.lit("")).alias(field.name))
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(F.nanvl(col, F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            exprs.append(col)
    return df.select(*exprs)


def file_order() -> Column:
    """``_ord`` for a Parquet scan: (file path, stored row index)."""
    return F.struct(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("pos"))


def read_raw(spark: SparkSession, source_dir: str, table: str, *,
             normalize: bool = True, with_order: bool = True) -> DataFrame:
    """Read one raw extract by column name with its declared types.

    ``normalize`` turns empty text and NaN into null; jobs that must show values
    exactly as stored pass ``normalize=False``.  ``with_order`` adds ``_ord``.
    """
    schema = RAW_SCHEMAS[table]
    df = spark.read.schema(schema).parquet(raw_path(source_dir, table))
    names = [f.name for f in schema.fields]
    if with_order:
        df = df.select(*names, file_order().alias(ORDER_COLUMN))
    else:
        df = df.select(*names)
    if normalize:
        df = normalize_missing(df, names)
    return df


def read_all_raw(spark: SparkSession, source_dir: str, **kwargs) -> dict[str, DataFrame]:
    """The four extracts, keyed by table name."""
    return {t: read_raw(spark, source_dir, t, **kwargs) for t in RAW_TABLES}


def stored_columns(spark: SparkSession, source_dir: str, table: str) -> list[str]:
    """Column names of the extract's files, in stored order (read from the footers)."""
    return spark.read.parquet(raw_path(source_dir, table)).columns


def read_stored(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """An extract with its own stored columns and types, values untouched, plus ``_ord``.

    For jobs that show what the files hold (shapes, previews) rather than
    what the declared schema expects.
    """
    df = spark.read.parquet(raw_path(source_dir, table))
    return df.select(*[F.col(f"`{c}`") for c in df.columns], file_order().alias(ORDER_COLUMN))
