"""Star schema: four dimensions with dense surrogate keys and the sales fact.

Plan shape, chosen for large inputs:

* Dimensions deduplicate with a keep-first hash aggregate (map-side combine,
  so a hot id costs one row per task) and are numbered by ``dense_key``.
* The fact needs only three fact-sized shuffles: order lines meet products on
  ``product_id``, then orders on ``order_id``, then customers on
  ``customer_id``.  The other lookups are resolved on the smaller sides first:
  ``date_key`` is attached to each order (orders meet ``dim_date`` on the
  purchase time), ``customer_key`` and ``location_key`` to each customer row.
  This is equivalent to looking them up on the fact: a matched customer row
  always has its id in ``dim_customer`` and its (city, state) in
  ``dim_location``; an order whose customer is unknown joins nulls, whose
  location is the (null, null) entry when one exists.
* Every join is null-safe where the semantics need it; adaptive execution
  broadcasts dimensions whose measured size allows it and splits the
  partitions of a hot customer or product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderhouse.functions import month_name, region_of_state
from orderhouse.operators import dense_key, keep_first, null_safe_join
from orderhouse.operators.keys import numbered_order, position_bucket
from orderhouse.plans.clean import (
    CLEAN_CUSTOMERS_SQL,
    CLEAN_ORDER_ITEMS_SQL,
    CLEAN_ORDERS_SQL,
    REGION_SQL,
)
from orderhouse.session import saved_columns
from orderhouse.sources.raw import ORDER_COLUMN

DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "customer_city", "customer_state",
                        "customer_region"]
DIM_PRODUCT_COLUMNS = ["product_key", "product_id", "product_category_name", "product_weight_g",
                       "weight_category"]
DIM_DATE_COLUMNS = ["date_key", "full_date", "year", "month", "day", "hour", "month_name"]
DIM_LOCATION_COLUMNS = ["location_key", "customer_city", "customer_state", "customer_region"]
FACT_COLUMNS = ["sales_key", "order_id", "order_item_id", "customer_key", "product_key",
                "date_key", "location_key", "price", "freight_value", "total_amount",
                "order_status", "delivery_time_days"]
FACT_LINE_COLUMNS = FACT_COLUMNS[1:]

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# Declared types of the warehouse tables; text limits are checked by
# ``audit.constraint_checks`` before a load is published.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": _schema(("customer_key", _L), ("customer_id", _S), ("customer_city", _S),
                            ("customer_state", _S), ("customer_region", _S)),
    "dim_product": _schema(("product_key", _L), ("product_id", _S),
                           ("product_category_name", _S), ("product_weight_g", _D),
                           ("weight_category", _S)),
    "dim_date": _schema(("date_key", _L), ("full_date", T.TimestampNTZType()), ("year", _I),
                        ("month", _I), ("day", _I), ("hour", _I), ("month_name", _S)),
    "dim_location": _schema(("location_key", _L), ("customer_city", _S), ("customer_state", _S),
                            ("customer_region", _S)),
    "fact_sales": _schema(("sales_key", _L), ("order_id", _S), ("order_item_id", _I),
                          ("customer_key", _L), ("product_key", _L), ("date_key", _L),
                          ("location_key", _L), ("price", _D), ("freight_value", _D),
                          ("total_amount", _D), ("order_status", _S),
                          ("delivery_time_days", _D)),
}


def dim_customer(clean_customers: DataFrame) -> DataFrame:
    """One row per customer id (null is one id): its first row in file order."""
    firsts = keep_first(
        clean_customers.select("customer_id", "customer_city", "customer_state",
                               "customer_region", ORDER_COLUMN),
        ["customer_id"])
    keyed = dense_key(firsts, [ORDER_COLUMN], "customer_key", bucket=position_bucket())
    return keyed.select(*DIM_CUSTOMER_COLUMNS)


def dim_product(clean_products: DataFrame) -> DataFrame:
    """One row per product id (null is one id): its first row in file order."""
    firsts = keep_first(
        clean_products.select("product_id", "product_category_name", "product_weight_g",
                              "weight_category", ORDER_COLUMN),
        ["product_id"])
    keyed = dense_key(firsts, [ORDER_COLUMN], "product_key", bucket=position_bucket())
    return keyed.select(*DIM_PRODUCT_COLUMNS)


def dim_date(clean_orders: DataFrame) -> DataFrame:
    """One row per distinct non-null purchase time, keyed chronologically."""
    times = (clean_orders.select(F.col("order_purchase_timestamp").alias("full_date"))
             .where(F.col("full_date").isNotNull()).distinct())
    # A calendar day holds at most 86,400 distinct purchase seconds.
    keyed = dense_key(times, ["full_date"], "date_key",
                      bucket=F.unix_date(F.to_date("full_date")))
    ts = F.col("full_date")
    return keyed.select("date_key", "full_date", F.year(ts).alias("year"),
                        F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"),
                        F.hour(ts).alias("hour"), month_name(ts).alias("month_name"))


def location_order() -> list[F.Column]:
    """Key order of locations: state, then city, each ascending with nulls last."""
    return [F.col("customer_state").asc_nulls_last(), F.col("customer_city").asc_nulls_last()]


def location_bucket() -> F.Column:
    """One bucket per state, in key order (null state last).

    A bucket holds the distinct cities of one state: bounded by geography,
    not by the number of customers.
    """
    state = F.col("customer_state")
    return F.struct(state.isNull().alias("missing"), state.alias("state"))


def dim_location(clean_customers: DataFrame) -> DataFrame:
    """One row per distinct cleaned (city, state), keyed by state then city, nulls last."""
    pairs = clean_customers.select("customer_city", "customer_state").distinct()
    keyed = dense_key(pairs, location_order(), "location_key", bucket=location_bucket())
    return keyed.select("location_key", "customer_city", "customer_state",
                        region_of_state(F.col("customer_state")).alias("customer_region"))


def fact_lines(clean_order_items: DataFrame, clean_orders: DataFrame,
               clean_customers: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every order line with its order, customer and four dimension keys, before numbering.

    Repeated orders or customers multiply lines; a line with no order pairs
    with every customer whose id is null.  ``_lord`` is the unique order of
    each produced line (line, order row, customer row), for numbering.
    """
    clean_order_items, clean_orders, clean_customers = map(
        numbered_order, (clean_order_items, clean_orders, clean_customers))
    items = clean_order_items.select(
        "order_id", "order_item_id", "product_id", "price", "freight_value", "total_amount",
        F.col(ORDER_COLUMN).alias("_iord"))

    dates = dims["dim_date"].select(F.col("full_date").alias("_ts"), "date_key")
    orders = clean_orders.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "delivery_time_days", F.col(ORDER_COLUMN).alias("_oord"))
    orders = (orders.join(dates, orders["order_purchase_timestamp"] == dates["_ts"], "left")
              .drop("_ts", "order_purchase_timestamp"))

    customers = clean_customers.select(
        "customer_id", "customer_city", "customer_state", F.col(ORDER_COLUMN).alias("_cord"))
    customers = null_safe_join(
        customers, dims["dim_customer"].select("customer_id", "customer_key"), ["customer_id"])
    customers = null_safe_join(
        customers,
        dims["dim_location"].select("customer_city", "customer_state", "location_key"),
        ["customer_city", "customer_state"])
    customers = customers.drop("customer_city", "customer_state")

    unknown_location = (dims["dim_location"]
                        .where(F.col("customer_city").isNull() & F.col("customer_state").isNull())
                        .agg(F.max("location_key")).scalar())

    # Products first, while the lines are narrow: a short key then takes the place of the id.
    items = null_safe_join(items, dims["dim_product"].select("product_id", "product_key"),
                           ["product_id"]).drop("product_id")
    lines = null_safe_join(items, orders, ["order_id"])
    lines = null_safe_join(lines, customers, ["customer_id"])
    return lines.select(
        "order_id", "order_item_id", "customer_key", "product_key", "date_key",
        F.coalesce(F.col("location_key"), unknown_location).alias("location_key"),
        "price", "freight_value", "total_amount", "order_status", "delivery_time_days",
        F.struct("_iord", "_oord", "_cord").alias("_lord"))


def fact_sales(lines: DataFrame) -> DataFrame:
    """Number the fact lines 1..N into ``sales_key``.

    Numbering reads the lines twice, to count the buckets and to number inside
    them, so they are saved first and their joins run once.
    """
    # Lines are bucketed by their order line's stored position; a bucket holds
    # 2**16 order lines times the fan-out of their repeated orders and customers.
    bucket = F.shiftright("_lord._iord", 16)
    return dense_key(saved_columns(lines), ["_lord"], "sales_key", bucket=bucket).select(*FACT_COLUMNS)


def natural_key(*cols: str) -> F.Column:
    """An unambiguous text key of natural key values, null being a value of its own.

    Reports only need surrogate keys to be equal when natural keys are equal
    (null equal to null), never their numbers.  Joining on this text with plain
    equality gives the null-safe lookup without numbering anything.
    """
    parts = [F.when(F.col(c).isNull(), F.lit("n")).otherwise(
        F.concat(F.lit("v"), F.length(F.col(c)).cast("string"), F.lit(":"), F.col(c)))
        for c in cols]
    return F.concat(*parts) if len(parts) > 1 else parts[0]


class _NaturalDimensions(dict):
    """Natural-key dimensions, each planned on first access."""

    def __init__(self, clean: dict[str, DataFrame], plain: dict[str, DataFrame] | None = None):
        super().__init__()
        self._clean = clean
        self._plain = plain if plain is not None else clean

    def __missing__(self, name: str) -> DataFrame:
        clean, plain = self._clean, self._plain
        if name == "dim_customer":
            firsts = keep_first(clean["customers"].select(
                "customer_id", "customer_city", "customer_state", "customer_region",
                ORDER_COLUMN), ["customer_id"])
            value = firsts.select(natural_key("customer_id").alias("customer_key"),
                                  *DIM_CUSTOMER_COLUMNS[1:])
        elif name == "dim_product":
            firsts = keep_first(clean["products"].select(
                "product_id", "product_category_name", "product_weight_g", "weight_category",
                ORDER_COLUMN), ["product_id"])
            value = firsts.select(natural_key("product_id").alias("product_key"),
                                  *DIM_PRODUCT_COLUMNS[1:])
        elif name == "dim_date":
            ts = F.col("full_date")
            times = (plain["shop_orders"]
                     .select(F.col("order_purchase_timestamp").alias("full_date"))
                     .where(ts.isNotNull()).distinct())
            value = times.select(ts.cast("string").alias("date_key"), "full_date",
                                 F.year(ts).alias("year"), F.month(ts).alias("month"),
                                 F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour"),
                                 month_name(ts).alias("month_name"))
        elif name == "dim_location":
            pairs = plain["customers"].select("customer_city", "customer_state").distinct()
            value = pairs.select(
                natural_key("customer_city", "customer_state").alias("location_key"),
                "customer_city", "customer_state",
                region_of_state(F.col("customer_state")).alias("customer_region"))
        else:
            raise KeyError(name)
        self[name] = value
        return value


def natural_dimensions(clean: dict[str, DataFrame],
                       plain: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Dimensions keyed by their natural key, for reports: nothing is numbered.

    Attributes are those of the numbered dimensions (first row per id in file
    order, distinct purchase times, distinct locations); only the key differs.
    Each dimension is planned only when a report asks for it.  ``plain``
    holds the same clean tables without file order, for the dimensions that
    do not need it.
    """
    return _NaturalDimensions(clean, plain)


def natural_fact_lines(clean_order_items: DataFrame, clean_orders: DataFrame,
                       clean_customers: DataFrame, dim_product: DataFrame | None) -> DataFrame:
    """Fact lines keyed like ``natural_dimensions``: same rows as ``fact_lines``.

    The customer and location keys come straight from the matched customer
    row; the date key is the purchase time; only the product lookup needs a
    join, to tell known products from unknown ones.  Without ``dim_product``
    the product key is left null.  The lines also carry ``purchase_time`` and
    ``location_state``, the attributes the date and location dimensions derive
    from their keys, so reports by month or region need no dimension join.
    """
    items = clean_order_items.select(
        "order_id", "order_item_id", "product_id", "price", "freight_value", "total_amount")
    orders = clean_orders.select(
        "order_id", "customer_id", "order_status", "delivery_time_days",
        F.col("order_purchase_timestamp").alias("purchase_time"),
        F.col("order_purchase_timestamp").cast("string").alias("date_key"))
    customers = clean_customers.select(
        "customer_id", natural_key("customer_id").alias("customer_key"),
        natural_key("customer_city", "customer_state").alias("location_key"),
        F.col("customer_state").alias("location_state"))
    unknown = clean_customers.where(F.col("customer_city").isNull()
                                    & F.col("customer_state").isNull())
    unknown_location = unknown.agg(F.max(natural_key("customer_city", "customer_state"))).scalar()
    lines = null_safe_join(items, orders, ["order_id"])
    lines = null_safe_join(lines, customers, ["customer_id"])
    if dim_product is not None:
        lines = null_safe_join(lines, dim_product.select("product_id", "product_key"),
                               ["product_id"])
    else:
        lines = lines.withColumn("product_key", F.lit(None).cast("string"))
    return lines.select(
        "order_id", "order_item_id", "customer_key", "product_key", "date_key",
        F.coalesce(F.col("location_key"), unknown_location).alias("location_key"),
        "price", "freight_value", "total_amount", "order_status", "delivery_time_days",
        "purchase_time", "location_state")


def build_dimensions(clean: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four dimensions from the clean layer, keyed by table name."""
    return {
        "dim_customer": dim_customer(clean["customers"]),
        "dim_product": dim_product(clean["products"]),
        "dim_date": dim_date(clean["shop_orders"]),
        "dim_location": dim_location(clean["customers"]),
    }


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw extracts, for the tables whose content
# does not depend on file order.

DIM_DATE_SQL = f"""
WITH t AS (SELECT DISTINCT order_purchase_timestamp AS ts FROM ({CLEAN_ORDERS_SQL})
           WHERE order_purchase_timestamp IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY ts) AS BIGINT) AS date_key, ts AS full_date,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour,
       monthname(ts) AS month_name
FROM t
"""

DIM_LOCATION_SQL = f"""
WITH l AS (SELECT DISTINCT customer_city, customer_state FROM ({CLEAN_CUSTOMERS_SQL}))
SELECT CAST(row_number() OVER (ORDER BY customer_state ASC NULLS LAST,
                                        customer_city ASC NULLS LAST) AS BIGINT) AS location_key,
       customer_city, customer_state, {REGION_SQL.format(s='customer_state')} AS customer_region
FROM l
"""

# Fact lines on natural keys: every line, its order rows and their customer rows,
# null equal to null.  c_hit marks a matched customer row; a line whose customer
# is unknown takes the (null, null) location when some customer row has one.
FACT_LINES_SQL = f"""
SELECT i.order_id, i.order_item_id, i.product_id, i.price, i.freight_value, i.total_amount,
       o.order_status, o.order_purchase_timestamp, o.delivery_time_days,
       c.customer_id AS matched_customer_id, c.c_hit,
       CASE WHEN c.c_hit IS NOT NULL THEN c.customer_city END AS customer_city,
       CASE WHEN c.c_hit IS NOT NULL THEN c.customer_state END AS customer_state,
       (c.c_hit IS NOT NULL OR EXISTS (SELECT 1 FROM ({CLEAN_CUSTOMERS_SQL}) n
                                       WHERE n.customer_city IS NULL
                                         AND n.customer_state IS NULL)) AS has_location
FROM ({CLEAN_ORDER_ITEMS_SQL}) i
LEFT JOIN ({CLEAN_ORDERS_SQL}) o ON i.order_id IS NOT DISTINCT FROM o.order_id
LEFT JOIN (SELECT *, 1 AS c_hit FROM ({CLEAN_CUSTOMERS_SQL})) c
       ON o.customer_id IS NOT DISTINCT FROM c.customer_id
"""
