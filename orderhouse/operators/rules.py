"""Declarative data-quality rules, evaluated with one scan per table.

A rule names a table, a rule, the columns it looks at and an aggregate that
counts violating rows.  ``run_rules`` groups the rules by table, evaluates all
of a table's counts in a single ``agg`` (so a table is scanned once, whatever
the number of rules), and returns one row per rule in the order given.
Rules only count: they never drop or change rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_RESULT_COLUMNS = ["rule_order", "table_name", "rule", "columns", "violations", "passed"]


@dataclass(frozen=True)
class Rule:
    """One counted check: ``count`` builds the aggregate of violating rows."""

    table: str
    name: str
    columns: str
    count: Callable[[], Column]


def null_rule(table: str, column: str) -> Rule:
    """Rows where ``column`` is missing (inputs carry empty text and NaN as null)."""
    return Rule(table, f"null_{column}", column, lambda: F.count_if(F.col(column).isNull()))


def duplicate_rule(table: str, keys: list[str]) -> Rule:
    """Rows beyond the first for each key value; a missing key is one value.

    Wrapping the key in a struct makes ``count_distinct`` count a null key
    (it skips rows where any argument is null).
    """
    return Rule(table, "duplicate_key", ",".join(keys),
                lambda: F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(k) for k in keys])))


def predicate_rule(table: str, name: str, columns: str, predicate: Callable[[], Column]) -> Rule:
    """Rows where ``predicate`` is true; null never counts."""
    return Rule(table, name, columns, lambda: F.count_if(F.coalesce(predicate(), F.lit(False))))


def run_rules(tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """Evaluate ``rules`` over ``tables``: one row per rule, in rule order."""
    if not rules:
        raise ValueError("no rules to run")
    per_table: dict[str, list[tuple[int, Rule]]] = {}
    for order, rule in enumerate(rules, start=1):
        per_table.setdefault(rule.table, []).append((order, rule))

    parts = []
    for table, numbered in per_table.items():
        counts = tables[table].agg(*[r.count().cast("bigint").alias(f"_r{o}") for o, r in numbered])
        rows = [F.struct(F.lit(o).cast("int").alias("rule_order"),
                         F.lit(table).alias("table_name"),
                         F.lit(r.name).alias("rule"),
                         F.lit(r.columns).alias("columns"),
                         F.col(f"_r{o}").alias("violations"))
                for o, r in numbered]
        parts.append(counts.select(F.explode(F.array(*rows)).alias("_rule")).select("_rule.*"))

    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return (result.withColumn("passed", F.col("violations") == 0)
            .orderBy("rule_order")
            .select(*RULE_RESULT_COLUMNS))
