"""Estimates within their stated bounds, and the risk model on held-out orders."""

from __future__ import annotations

import math

from orderhouse import jobs
from orderhouse.plans import risk
from orderhouse.plans.model import RetailModel


def _delivered_lines(spark, source):
    model = RetailModel(spark, source)
    lines = model.report_lines()
    return model, lines.where("order_status = 'Delivered'")


def test_unique_customers_within_five_percent(spark, sf001):
    exact = {(r[0], r[1]): r[4] for r in jobs.revenue_by_region(spark, sf001).collect()}
    estimates = jobs.approx_unique_customers_by_region(spark, sf001).collect()
    assert {(r[0], r[1]) for r in estimates} == set(exact)
    for r in estimates:
        assert abs(r["unique_customers_estimate"] - exact[(r[0], r[1])]) <= 0.05 * exact[(r[0], r[1])]


def test_quantiles_within_rank_error(spark, sf001):
    model, lines = _delivered_lines(spark, sf001)
    regions = {r["location_key"]: r["customer_region"]
               for r in model.report_dims["dim_location"].collect()}
    values = {}
    for r in lines.where("delivery_time_days > 0 AND location_key IS NOT NULL").collect():
        values.setdefault(regions[r["location_key"]], []).append(r["delivery_time_days"])
    for r in jobs.approx_delivery_quantiles(spark, sf001).collect():
        group = sorted(values[r["customer_region"]])
        n = len(group)
        assert r["total_deliveries"] == n
        for q, got in ((0.5, r["median_days"]), (0.9, r["p90_days"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(group) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_products(spark, sf001):
    _, lines = _delivered_lines(spark, sf001)
    counted = lines.where("product_key IS NOT NULL").groupBy("product_key").count().collect()
    total = sum(r["count"] for r in counted)
    model = RetailModel(spark, sf001)
    ids = {r["product_key"]: r["product_id"] for r in model.report_dims["dim_product"].collect()}
    exact = {ids[r["product_key"]]: r["count"] for r in counted}
    reported = {r["product_id"]: r["estimated_rows"]
                for r in jobs.approx_top_products(spark, sf001).collect()}
    for product, n in exact.items():
        if n >= 0.01 * total:
            assert product in reported
        if n < 0.009 * total:
            assert product not in reported
    for product, estimate in reported.items():
        assert abs(estimate - exact[product]) <= 0.001 * total


def test_risk_model_ranks_held_out_orders(spark, sf001):
    model = RetailModel(spark, sf001)
    features = risk.order_features(model.clean["shop_orders"], model.clean["order_items"],
                                   model.clean["customers"])
    assert risk.held_out_auc(risk.training_rows(features)) > 0.75


def test_risk_scores_exactly_the_open_orders(spark, sf001):
    scored = jobs.late_delivery_risk(spark, sf001)
    rows = scored.collect()
    assert all(0.0 <= r["late_risk"] <= 1.0 for r in rows)
    assert all(r["order_status"] not in risk.CLOSED_STATUSES for r in rows)
    delivered = {r["order_id"] for r in jobs.clean_orders(spark, sf001)
                 .where("order_status = 'Delivered'").collect()}
    assert not delivered & {r["order_id"] for r in rows}
