"""The retail quality rules over the raw extracts, and their reports.

Twenty-four rules, in a fixed order: twelve null checks, four duplicate-key
checks, three numeric ranges, the accepted order statuses, and four checks of
the purchase time (parseable, not in the future, not before 2016, not after
the first instant of 2019).  Inputs are the extracts with empty text and NaN
read as null.  Failures are reported, never enforced.
"""

from __future__ import annotations

import datetime as _dt
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions import ntz_literal, parse_timestamp
from orderhouse.operators.rules import (
    Rule,
    duplicate_rule,
    null_rule,
    predicate_rule,
    run_rules,
)

# The eight order statuses the marketplace accepts, compared exactly.
ACCEPTED_STATUSES = ["delivered", "shipped", "canceled", "unavailable", "invoiced",
                     "processing", "created", "approved"]

# Columns each extract must fill.
REQUIRED_COLUMNS = {
    "customers": ["customer_id", "customer_city", "customer_state"],
    "products": ["product_id", "product_category_name"],
    "shop_orders": ["order_id", "customer_id", "order_status", "order_purchase_timestamp"],
    "order_items": ["order_id", "product_id", "price"],
}

# The key each extract should hold once.
TABLE_KEYS = {
    "customers": ["customer_id"],
    "products": ["product_id"],
    "shop_orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
}

# The marketplace's data period: purchases before the first bound or after the
# second are suspicious.  Both bounds are exclusive.
PERIOD_START = _dt.datetime(2016, 1, 1)
PERIOD_END = _dt.datetime(2019, 1, 1)

DEFAULT_AS_OF = _dt.datetime(2027, 1, 1)

RESULT_COLUMNS = ["table_name", "rule", "columns", "violations"]


def _ts(value: _dt.datetime):
    return ntz_literal(value)


def _purchase():
    return parse_timestamp(F.col("order_purchase_timestamp"))


def null_rules() -> list[Rule]:
    return [null_rule(t, c) for t, cols in REQUIRED_COLUMNS.items() for c in cols]


def duplicate_rules() -> list[Rule]:
    return [duplicate_rule(t, keys) for t, keys in TABLE_KEYS.items()]


def numeric_range_rules(include_weight: bool = True) -> list[Rule]:
    """Weight at or below 0, price at or below 0, freight below 0.

    ``include_weight=False`` leaves the weight rule out, for extracts whose
    files carry no weight column.
    """
    rules = []
    if include_weight:
        rules.append(predicate_rule("products", "weight_not_positive", "product_weight_g",
                                    lambda: F.col("product_weight_g") <= 0))
    rules += [
        predicate_rule("order_items", "price_not_positive", "price", lambda: F.col("price") <= 0),
        predicate_rule("order_items", "freight_negative", "freight_value",
                       lambda: F.col("freight_value") < 0),
    ]
    return rules


def accepted_values_rules() -> list[Rule]:
    """Status not exactly one of the accepted values; a missing status violates."""
    def violates():
        status = F.col("order_status")
        return status.isNull() | ~status.isin(ACCEPTED_STATUSES)
    return [predicate_rule("shop_orders", "status_not_allowed", "order_status", violates)]


def parseable_date_rules() -> list[Rule]:
    """Purchase time missing or not a date and time (overlaps the null rule)."""
    return [predicate_rule("shop_orders", "purchase_unparseable", "order_purchase_timestamp",
                           lambda: _purchase().isNull())]


def future_date_rules(as_of: _dt.datetime = DEFAULT_AS_OF) -> list[Rule]:
    return [predicate_rule("shop_orders", "purchase_in_future", "order_purchase_timestamp",
                           lambda: _purchase() > _ts(as_of))]


def date_range_rules() -> list[Rule]:
    return [
        predicate_rule("shop_orders", "purchase_before_2016", "order_purchase_timestamp",
                       lambda: _purchase() < _ts(PERIOD_START)),
        predicate_rule("shop_orders", "purchase_after_2018", "order_purchase_timestamp",
                       lambda: _purchase() > _ts(PERIOD_END)),
    ]


def all_rules(as_of: _dt.datetime = DEFAULT_AS_OF, include_weight: bool = True) -> list[Rule]:
    """The 24 rules in report order (23 without the weight rule)."""
    return (null_rules() + duplicate_rules() + numeric_range_rules(include_weight)
            + accepted_values_rules() + parseable_date_rules() + future_date_rules(as_of)
            + date_range_rules())


def quality_report(tables: dict[str, DataFrame], as_of: _dt.datetime = DEFAULT_AS_OF,
                   include_weight: bool = True) -> DataFrame:
    """All rules: rule_order, table_name, rule, columns, violations, passed."""
    return run_rules(tables, all_rules(as_of, include_weight))


def rule_counts(tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """A subset of rules without the order and pass columns."""
    return run_rules(tables, rules).select(*RESULT_COLUMNS)


def invalid_status_values(stored_orders: DataFrame) -> DataFrame:
    """Distinct statuses that are not accepted, exactly as stored, with their row counts.

    Null and empty text form one row whose status is null.
    """
    status = F.nullif(F.col("order_status"), F.lit(""))
    bad = stored_orders.select(status.alias("order_status")).where(
        F.col("order_status").isNull() | ~F.col("order_status").isin(ACCEPTED_STATUSES))
    return (bad.groupBy("order_status").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("rows").desc(), F.col("order_status").asc_nulls_last()))


def duplicate_key_details(tables: dict[str, DataFrame]) -> DataFrame:
    """Each repeated key value: its rows and how many distinct full rows they hold.

    ``distinct_rows`` of 1 means exact repeats; more means conflicting
    versions.  Inputs carry empty text and NaN as null, so NaN equals NaN and
    empty text equals null.  The order_items key prints as ``order_id:item``.
    """
    parts = []
    for table, keys in TABLE_KEYS.items():
        df = tables[table].drop("_ord")
        if len(keys) == 1:
            key_value = F.col(keys[0]).cast("string")
        else:
            key_value = F.concat_ws(":", F.coalesce(F.col(keys[0]), F.lit("")),
                                    F.col(keys[1]).cast("string"))
        whole = F.struct(*[F.col(c) for c in df.columns])
        grouped = (df.groupBy(*keys)
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.count_distinct(whole).alias("distinct_rows"))
                   .where(F.col("rows") > 1))
        parts.append(grouped.select(F.lit(table).alias("table_name"),
                                    key_value.alias("key_value"), "rows", "distinct_rows"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.orderBy("table_name", F.col("rows").desc(), F.col("key_value").asc_nulls_last())


def report_text(report_rows: list, run_at: _dt.datetime) -> str:
    """The human-readable report: what was checked and when, then the broken rules by table.

    The rule that most rows break comes first.  Rules that hold are only counted.
    """
    broken = sorted((r for r in report_rows if not r["passed"]),
                    key=lambda r: (r["table_name"], -r["violations"], r["rule"]))
    lines = [f"Order extracts checked on {run_at:%d %B %Y at %H:%M:%S}",
             f"{len(broken)} of {len(report_rows)} rules are broken." if broken
             else f"All {len(report_rows)} rules hold."]
    for table, rows in groupby(broken, key=lambda r: r["table_name"]):
        lines += ["", table]
        lines += [f"{r['violations']:>12,} rows  {r['rule']} ({r['columns']})" for r in rows]
    return "\n".join(lines) + "\n"


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw extracts registered as views under their
# table names.  Missing means null, empty text or NaN.

def _missing_sql(column: str, numeric: bool = False) -> str:
    if numeric:
        return f"({column} IS NULL OR isnan({column}))"
    return f"({column} IS NULL OR {column} = '')"


_PURCHASE_SQL = ("CASE WHEN regexp_full_match(order_purchase_timestamp, '\\d{4}-\\d{2}-\\d{2}"
                 "( \\d{2}:\\d{2}:\\d{2})?') THEN TRY_CAST(order_purchase_timestamp AS TIMESTAMP) END")

_NUMERIC_COLUMNS = {"price"}


def _rule_sql(order: int, table: str, rule: str, columns: str, count: str) -> str:
    return (f"SELECT {order} AS rule_order, '{table}' AS table_name, '{rule}' AS rule, "
            f"'{columns}' AS columns, CAST({count} AS BIGINT) AS violations FROM {table}")


def _report_parts() -> list[str]:
    parts, order = [], 0
    for table, cols in REQUIRED_COLUMNS.items():
        for c in cols:
            order += 1
            parts.append(_rule_sql(order, table, f"null_{c}", c,
                                   f"count(*) FILTER (WHERE {_missing_sql(c, c in _NUMERIC_COLUMNS)})"))
    for table, keys in TABLE_KEYS.items():
        order += 1
        key = ", ".join(f"nullif({k}, '')" if k != "order_item_id" else k for k in keys)
        parts.append(_rule_sql(order, table, "duplicate_key", ",".join(keys),
                               f"count(*) - count(DISTINCT row({key}))"))
    accepted = ", ".join(f"'{s}'" for s in ACCEPTED_STATUSES)
    ranges = [
        ("products", "weight_not_positive", "product_weight_g",
         "product_weight_g <= 0 AND NOT isnan(product_weight_g)"),
        ("order_items", "price_not_positive", "price", "price <= 0 AND NOT isnan(price)"),
        ("order_items", "freight_negative", "freight_value",
         "freight_value < 0 AND NOT isnan(freight_value)"),
        ("shop_orders", "status_not_allowed", "order_status",
         f"order_status IS NULL OR order_status NOT IN ({accepted})"),
        ("shop_orders", "purchase_unparseable", "order_purchase_timestamp",
         f"({_PURCHASE_SQL}) IS NULL"),
        ("shop_orders", "purchase_in_future", "order_purchase_timestamp",
         f"({_PURCHASE_SQL}) > TIMESTAMP '{DEFAULT_AS_OF:%Y-%m-%d %H:%M:%S}'"),
        ("shop_orders", "purchase_before_2016", "order_purchase_timestamp",
         f"({_PURCHASE_SQL}) < TIMESTAMP '2016-01-01 00:00:00'"),
        ("shop_orders", "purchase_after_2018", "order_purchase_timestamp",
         f"({_PURCHASE_SQL}) > TIMESTAMP '2019-01-01 00:00:00'"),
    ]
    for table, rule, column, predicate in ranges:
        order += 1
        parts.append(_rule_sql(order, table, rule, column,
                               f"count(*) FILTER (WHERE coalesce({predicate}, false))"))
    return parts


def _rules_sql(first: int, last: int, with_pass: bool = False) -> str:
    union = " UNION ALL ".join(_report_parts())
    extra = ", violations = 0 AS passed" if with_pass else ""
    lead = "rule_order, " if with_pass else ""
    return (f"SELECT {lead}table_name, rule, columns, violations{extra} FROM ({union}) "
            f"WHERE rule_order BETWEEN {first} AND {last} ORDER BY rule_order")


DATA_QUALITY_REPORT_SQL = _rules_sql(1, 24, with_pass=True)
CHECK_NULLS_SQL = _rules_sql(1, 12)
CHECK_DUPLICATES_SQL = _rules_sql(13, 16)
CHECK_NUMERIC_RANGE_SQL = _rules_sql(17, 19)
CHECK_ACCEPTED_VALUES_SQL = _rules_sql(20, 20)
CHECK_PARSEABLE_DATES_SQL = _rules_sql(21, 21)
CHECK_FUTURE_DATES_SQL = _rules_sql(22, 22)
CHECK_DATE_RANGE_SQL = _rules_sql(23, 24)

INVALID_STATUS_VALUES_SQL = f"""
SELECT nullif(order_status, '') AS order_status, count(*) AS rows
FROM shop_orders
WHERE order_status IS NULL OR order_status = ''
   OR order_status NOT IN ({", ".join(f"'{s}'" for s in ACCEPTED_STATUSES)})
GROUP BY 1
ORDER BY rows DESC, order_status ASC NULLS LAST
"""
