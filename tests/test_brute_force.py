"""File-order jobs against brute-force versions written row by row in Python.

Arrow keeps the stored row order of a Parquet file and, with keys filled by
a sentinel, matches missing keys to each other, so these versions state the
jobs independently of the Spark plans: first rows per id, dense keys in order
of first appearance, the fan-out of the fact, the top-k reports, the keyed
upsert, late arrivals, quarantine reasons, previews and duplicate details.
"""

from __future__ import annotations

import datetime as dt
import math
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex

from helpers import assert_same_rows, rows_of
from orderhouse import jobs
from orderhouse.plans.buyers import extend_address_history

MISSING = "\x00missing"
REGIONS = {s: r for r, states in {
    "Southeast": "SP RJ MG ES", "South": "PR SC RS",
    "Northeast": "BA PE CE MA PB RN AL SE PI", "North": "AM PA RO AC AP RR TO",
    "Central-West": "GO MT MS DF"}.items() for s in states.split()}
ACCEPTED = {"delivered", "shipped", "canceled", "unavailable", "invoiced", "processing",
            "created", "approved"}
SHAPE = regex.compile(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\Z")


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, str) and v == "":
        return None
    return v


def _title(s):
    if s is None:
        return None
    return regex.sub(r"\p{L}+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), s)


def _parse(s):
    s = _none(s)
    if s is None or not SHAPE.match(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S" if " " in s else "%Y-%m-%d")
    except ValueError:
        return None


def _cents(x):
    return None if x is None else int(round(x * 100))


def _rounded_mean(values):
    vals = [_cents(v) for v in values if v is not None]
    if not vals:
        return None
    s, n = sum(vals), len(vals)
    q = (2 * abs(s) + n) // (2 * n)
    return (q if s >= 0 else -q) / 100


def _exact_sum(values):
    vals = [_cents(v) for v in values if v is not None]
    return sum(vals) / 100 if vals else None


def _load(source, table):
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


class Model:
    """Brute-force clean layer, dimensions and fact of one folder."""

    def __init__(self, source):
        self.customers = [self._customer(r) for r in _load(source, "customers")]
        products = [{k: _none(v) for k, v in r.items()} for r in _load(source, "products")]
        weights = [p["product_weight_g"] for p in products
                   if p["product_weight_g"] is not None and p["product_weight_g"] > 0]
        mean = sum(weights) / len(weights) if weights else None
        for p in products:
            w = p["product_weight_g"]
            p["product_weight_g"] = mean if (w is not None and w <= 0) else w
            w = p["product_weight_g"]
            p["weight_category"] = ("Light" if w is not None and w <= 500 else
                                    "Medium" if w is not None and w <= 5000 else "Heavy")
            if p["product_category_name"] is None:
                p["product_category_name"] = "Unknown"
        self.products = products
        self.orders = [self._order(r) for r in _load(source, "shop_orders")]
        self.items = [self._item(r) for r in _load(source, "order_items")]

    @staticmethod
    def _customer(r):
        r = {k: _none(v) for k, v in r.items()}
        r["customer_city"] = _title(r["customer_city"])
        r["customer_state"] = r["customer_state"].upper() if r["customer_state"] else None
        r["customer_region"] = REGIONS.get(r["customer_state"], "Other")
        return r

    @staticmethod
    def _order(r):
        r = {k: _none(v) for k, v in r.items()}
        r["order_status"] = _title(r["order_status"])
        p = _parse(r["order_purchase_timestamp"])
        d = _parse(r["order_delivered_customer_date"])
        r["ts"] = p
        r["days"] = (math.floor((d - p).total_seconds() / 86400) if p and d else None)
        return r

    @staticmethod
    def _item(r):
        r = {k: _none(v) for k, v in r.items()}
        p, f = r["price"], r["freight_value"]
        r["total_amount"] = None if p is None or f is None else (_cents(p) + _cents(f)) / 100
        return r

    def firsts(self, rows, key):
        seen, out = set(), []
        for r in rows:
            k = MISSING if r[key] is None else r[key]
            if k not in seen:
                seen.add(k)
                out.append(r)
        return out

    def dim_customer(self):
        return [(i + 1, r["customer_id"], r["customer_city"], r["customer_state"],
                 r["customer_region"]) for i, r in enumerate(self.firsts(self.customers,
                                                                         "customer_id"))]

    def dim_product(self):
        return [(i + 1, r["product_id"], r["product_category_name"], r["product_weight_g"],
                 r["weight_category"]) for i, r in enumerate(self.firsts(self.products,
                                                                        "product_id"))]

    def fact(self):
        """Fact rows without sales_key, keyed by natural keys."""
        orders_by = {}
        for o in self.orders:
            orders_by.setdefault(o["order_id"] or MISSING, []).append(o)
        customers_by = {}
        for c in self.customers:
            customers_by.setdefault(c["customer_id"] or MISSING, []).append(c)
        products = {(p["product_id"] or MISSING) for p in self.products}
        customers = {(c["customer_id"] or MISSING) for c in self.customers}
        locations = {(c["customer_city"], c["customer_state"]) for c in self.customers}
        empty_order = {"customer_id": None, "order_status": None, "ts": None, "days": None}
        out = []
        for it in self.items:
            for o in orders_by.get(it["order_id"] or MISSING, [empty_order]):
                cid = o["customer_id"] or MISSING
                for c in customers_by.get(cid, [None]):
                    loc = (c["customer_city"], c["customer_state"]) if c else (None, None)
                    out.append({
                        "order_id": it["order_id"], "order_item_id": it["order_item_id"],
                        "customer": cid if cid in customers else None,
                        "product": (it["product_id"] or MISSING)
                        if (it["product_id"] or MISSING) in products else None,
                        "ts": o["ts"], "location": loc if loc in locations else None,
                        "price": it["price"], "freight_value": it["freight_value"],
                        "total_amount": it["total_amount"], "order_status": o["order_status"],
                        "delivery_time_days": o["days"]})
        return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, sf001, odd_dir):
    source = sf001 if request.param == "sf0.01" else odd_dir
    return source, Model(source)


def test_dim_customer(spark, case):
    source, model = case
    assert_same_rows(rows_of(jobs.dim_customer(spark, source).orderBy("customer_key")),
                     [tuple(r) for r in model.dim_customer()], ordered=True)


def test_dim_product(spark, case):
    source, model = case
    expected = [tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in r)
                for r in model.dim_product()]
    assert_same_rows(rows_of(jobs.dim_product(spark, source).orderBy("product_key")), expected,
                     ordered=True)


def test_fact_sales(spark, case):
    source, model = case
    fact = jobs.fact_sales(spark, source)
    dims = {n: getattr(jobs, n)(spark, source) for n in
            ("dim_customer", "dim_product", "dim_date", "dim_location")}
    cust = {r["customer_key"]: r["customer_id"] or MISSING for r in dims["dim_customer"].collect()}
    prod = {r["product_key"]: r["product_id"] or MISSING for r in dims["dim_product"].collect()}
    date = {r["date_key"]: r["full_date"] for r in dims["dim_date"].collect()}
    loc = {r["location_key"]: (r["customer_city"], r["customer_state"])
           for r in dims["dim_location"].collect()}
    rows = fact.collect()
    assert sorted(r["sales_key"] for r in rows) == list(range(1, len(rows) + 1))
    actual = [(r["order_id"], r["order_item_id"], cust.get(r["customer_key"]),
               prod.get(r["product_key"]), date.get(r["date_key"]), loc.get(r["location_key"]),
               r["price"], r["freight_value"], r["total_amount"], r["order_status"],
               r["delivery_time_days"]) for r in rows]
    expected = [(f["order_id"], f["order_item_id"], f["customer"], f["product"], f["ts"],
                 f["location"], f["price"], f["freight_value"], f["total_amount"],
                 f["order_status"], None if f["delivery_time_days"] is None
                 else float(f["delivery_time_days"])) for f in model.fact()]
    assert_same_rows(actual, expected)


def _product_report(model, by_category, k):
    dim = {(r[1] or MISSING): r for r in model.dim_product()}
    groups = {}
    for f in model.fact():
        if f["order_status"] != "Delivered" or f["product"] is None:
            continue
        p = dim[f["product"]]
        key = p[2] if by_category else p[0]
        g = groups.setdefault(key, {"p": p, "tot": [], "price": [], "orders": set(), "n": 0})
        g["tot"].append(f["total_amount"])
        g["price"].append(f["price"])
        g["n"] += 1
        if f["order_id"] is not None:
            g["orders"].add(f["order_id"])
    rows = []
    for key, g in groups.items():
        p = g["p"]
        rev = _exact_sum(g["tot"])
        if by_category:
            rows.append((key, rev, len(g["orders"]), g["n"], _rounded_mean(g["price"])))
        else:
            rows.append((p[1], p[2], p[4], rev, g["n"], _rounded_mean(g["price"])))
    name_at = 0
    rows.sort(key=lambda r: (r[name_at] is None, r[name_at] or ""))
    rows.sort(key=lambda r: (r[3 if not by_category else 1] is not None,
                             -(r[3 if not by_category else 1] or 0)))
    return rows[:k]


def test_top_products(spark, case):
    source, model = case
    assert_same_rows(rows_of(jobs.top_products(spark, source)),
                     _product_report(model, False, 10), ordered=True)


def test_revenue_by_category(spark, case):
    source, model = case
    assert_same_rows(rows_of(jobs.revenue_by_category(spark, source)),
                     _product_report(model, True, 15), ordered=True)


def test_order_status_upsert(spark, case):
    source, _ = case
    latest = {}
    for r in _load(source, "shop_orders"):
        if r["order_id"] is None or r["order_id"] == "":
            continue
        latest[r["order_id"]] = tuple(r.values())
    assert_same_rows(rows_of(jobs.order_status_upsert(spark, source)), list(latest.values()))


def test_late_arrival_report(spark, case):
    source, _ = case
    lo, hi = dt.datetime(2016, 1, 1), dt.datetime(2019, 1, 1)
    latest, expected = None, []
    for pos, r in enumerate(_load(source, "shop_orders"), start=1):
        ts = _parse(r["order_purchase_timestamp"])
        if ts is None or not (lo <= ts < hi):
            continue
        if latest is not None and (latest - ts).total_seconds() > 72 * 3600:
            expected.append((pos, r["order_id"], ts, latest,
                             float(f"{(latest - ts).total_seconds() / 3600:.12g}")))
        latest = ts if latest is None else max(latest, ts)
    assert_same_rows(rows_of(jobs.late_arrival_report(spark, source)), expected)


def test_quarantine_invalid_orders(spark, case):
    source, _ = case
    known = {c["customer_id"] for c in _load(source, "customers") if _none(c["customer_id"])}
    seen, expected = set(), []
    for r in _load(source, "shop_orders"):
        reasons = set()
        oid, cid = _none(r["order_id"]), _none(r["customer_id"])
        ts = _parse(r["order_purchase_timestamp"])
        if cid is None:
            reasons.add("missing_customer_id")
        elif cid not in known:
            reasons.add("unknown_customer")
        if oid is None:
            reasons.add("missing_order_id")
        elif oid in seen:
            reasons.add("repeated_order_id")
        else:
            seen.add(oid)
        if _none(r["order_status"]) not in ACCEPTED:
            reasons.add("status_not_allowed")
        if ts is None:
            reasons.add("purchase_unparseable")
        else:
            if ts > dt.datetime(2027, 1, 1):
                reasons.add("purchase_in_future")
            if ts < dt.datetime(2016, 1, 1):
                reasons.add("purchase_before_2016")
            if ts > dt.datetime(2019, 1, 1):
                reasons.add("purchase_after_2018")
        if reasons:
            expected.append(tuple(r.values()) + (tuple(sorted(reasons)),))
    assert_same_rows(rows_of(jobs.quarantine_invalid_orders(spark, source)), expected)


def _text(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else repr(v)
    return str(v)


def test_preview_rows(spark, case):
    source, _ = case
    expected = []
    for table in ("customers", "products", "shop_orders", "order_items"):
        for pos, row in enumerate(_load(source, table)[:2], start=1):
            expected.append((table, pos, tuple(_text(v) for v in row.values())))
    assert_same_rows(rows_of(jobs.preview_rows(spark, source)), expected)


def test_duplicate_key_details(spark, case):
    source, _ = case
    keys = {"customers": ["customer_id"], "products": ["product_id"],
            "shop_orders": ["order_id"], "order_items": ["order_id", "order_item_id"]}
    expected = []
    for table, cols in keys.items():
        groups = {}
        for r in _load(source, table):
            norm = tuple((k, _none(v)) for k, v in r.items())
            d = dict(norm)
            key = tuple(d[c] for c in cols)
            groups.setdefault(key, []).append(norm)
        for key, rows in groups.items():
            if len(rows) < 2:
                continue
            if len(cols) == 1:
                value = key[0]
            else:
                value = f"{key[0] or ''}:{key[1]}"
            expected.append((table, value, len(rows), len(set(rows))))
    expected.sort(key=lambda r: (r[0], -r[2], r[1] is None, r[1] or ""))
    assert_same_rows(rows_of(jobs.duplicate_key_details(spark, source)), expected, ordered=True)


def test_delivery_estimate_accuracy(spark, case):
    source, model = case
    regions = {(c["customer_id"] or MISSING): c["customer_region"]
               for c in model.firsts(model.customers, "customer_id")}
    groups = {}
    for r in _load(source, "shop_orders"):
        status = _title(_none(r["order_status"]))
        p = _parse(r["order_purchase_timestamp"])
        d = _parse(r["order_delivered_customer_date"])
        e = _parse(r["order_estimated_delivery_date"])
        if status != "Delivered" or p is None or d is None or e is None:
            continue
        region = regions.get(_none(r["customer_id"]) or MISSING, "Unknown")
        g = groups.setdefault(region, [])
        g.append((math.floor((d - e).total_seconds() / 86400), d.date() > e.date()))
    expected = []
    for region, rows in groups.items():
        days = [x for x, _ in rows]
        s, n = sum(days) * 10, len(days)
        q = (2 * abs(s) + n) // (2 * n)
        late = sum(1 for _, x in rows if x)
        share = float(f"{late / n:.4f}")
        expected.append((region, n, late, share, (q if s >= 0 else -q) / 10,
                         float(min(days)), float(max(days))))
    expected.sort(key=lambda r: (-r[3], r[0]))
    assert_same_rows(rows_of(jobs.delivery_estimate_accuracy(spark, source)), expected,
                     ordered=True)


def test_seller_shipping_delays(spark, case):
    source, _ = case
    latest = {}
    for r in _load(source, "shop_orders"):
        if _none(r["order_id"]) is not None:
            latest[r["order_id"]] = r
    counts = {}
    for it in _load(source, "order_items"):
        order = latest.get(_none(it["order_id"]))
        if order is None:
            continue
        carrier = _parse(order["order_delivered_carrier_date"])
        if carrier is None:
            continue
        limit = _parse(it["shipping_limit_date"])
        seller = _none(it["seller_id"])
        n, late = counts.get(seller, (0, 0))
        counts[seller] = (n + 1, late + (1 if limit is not None and carrier > limit else 0))
    expected = [(s, n, late, float(f"{late / n:.4f}")) for s, (n, late) in counts.items()]
    expected.sort(key=lambda r: (-r[2], r[0] is None, r[0] or ""))
    assert_same_rows(rows_of(jobs.seller_shipping_delays(spark, source)), expected, ordered=True)


PERIOD = dt.datetime(2016, 1, 1), dt.datetime(2019, 1, 1)


def _buyers(model):
    return {c["customer_id"]: c["customer_unique_id"]
            for c in model.firsts(model.customers, "customer_id") if c["customer_id"]}


def test_customer_retention_cohorts(spark, case):
    source, model = case
    buyer_of, months = _buyers(model), {}
    for o in model.orders:
        if (o["order_status"] == "Delivered" and o["ts"] and PERIOD[0] <= o["ts"] <= PERIOD[1]
                and o["customer_id"] in buyer_of):
            months.setdefault(buyer_of[o["customer_id"]], set()).add(
                o["ts"].year * 12 + o["ts"].month - 1)
    active = {}
    for bought in months.values():
        for month in bought:
            key = min(bought), month
            active[key] = active.get(key, 0) + 1
    expected = [(dt.date(first // 12, first % 12 + 1, 1), month - first, active[first, first], n,
                 float(f"{n / active[first, first]:.12g}"))
                for (first, month), n in active.items()]
    assert_same_rows(rows_of(jobs.customer_retention_cohorts(spark, source)), expected)


def test_customer_rfm_scores(spark, case):
    source, model = case
    buyer_of, bought = _buyers(model), {}
    for f in model.fact():
        if (f["order_status"] == "Delivered" and f["ts"] and PERIOD[0] <= f["ts"] <= PERIOD[1]
                and f["customer"] in buyer_of):
            bought.setdefault(buyer_of[f["customer"]], []).append(f)
    rows = [(buyer, max(f["ts"] for f in own), len({f["order_id"] for f in own} - {None}),
             _exact_sum([f["total_amount"] for f in own]) or 0.0) for buyer, own in bought.items()]
    scores = []
    for i in (1, 2, 3):
        values = sorted(r[i] for r in rows)
        scores.append([1 + 5 * bisect_left(values, r[i]) // len(rows) for r in rows])
    assert_same_rows(rows_of(jobs.customer_rfm_scores(spark, source)),
                     [r + s for r, s in zip(rows, zip(*scores))])


def test_customer_address_history(spark, case):
    source, model = case
    versions = {}
    for c in model.customers:
        if c["customer_id"] is None:
            continue
        own = versions.setdefault(c["customer_id"], [])
        address = (c["customer_zip_code_prefix"], c["customer_city"], c["customer_state"],
                   c["customer_region"])
        if own and own[-1][0] == address:
            own[-1][1] += 1
        else:
            own.append([address, 1])
    expected = [(customer, i + 1, *address, n, i + 1 == len(own))
                for customer, own in versions.items() for i, (address, n) in enumerate(own)]
    assert_same_rows(rows_of(jobs.customer_address_history(spark, source)), expected)


def test_address_history_grows_by_batches(spark):
    columns = ("customer_id string, customer_zip_code_prefix string, customer_city string, "
               "customer_state string, _ord int")
    rows = [("a", "1", "X", "SP", 0), ("a", "1", "X", "SP", 1), ("b", None, None, None, 2),
            ("a", "2", "Y", "RJ", 3), (None, "9", "Z", "SP", 4), ("b", None, None, None, 5),
            ("a", "1", "X", "SP", 6), ("c", "3", "Z", None, 7)]
    whole = rows_of(extend_address_history(None, spark.createDataFrame(rows, columns)))
    for cut in range(1, len(rows)):
        history = extend_address_history(None, spark.createDataFrame(rows[:cut], columns))
        both = extend_address_history(history, spark.createDataFrame(rows[cut:], columns))
        assert_same_rows(rows_of(both), whole)
    assert sorted(r[:2] for r in whole) == [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("c", 1)]


def test_address_history_sorts_once_and_holds_no_groups(spark):
    rows = spark.createDataFrame([("a", "1", "X", "SP", 0), ("a", "2", "Y", "RJ", 1)], (
        "customer_id string, customer_zip_code_prefix string, customer_city string, "
        "customer_state string, _ord int"))
    history = extend_address_history(extend_address_history(None, rows).localCheckpoint(), rows)
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan


def test_category_demand_forecast(spark, case):
    source, model = case
    start = dt.datetime(2018, 9, 17)
    category = {(r[1] or MISSING): r[2] for r in model.dim_product()}
    recent = {}
    for f in model.fact():
        if f["product"] and f["ts"] and PERIOD[0] <= f["ts"] < start:
            name = category[f["product"]]
            recent[name] = recent.get(name, 0) + (f["ts"] >= start - dt.timedelta(weeks=8))
    expected = [(name, start.date() + dt.timedelta(weeks=i), n / 8)
                for name, n in recent.items() for i in range(4)]
    assert_same_rows(rows_of(jobs.category_demand_forecast(spark, source)), expected)


def _values(rows, key):
    return [r[key] for r in rows if r[key] is not None]


def test_check_unmatched_keys(spark, case):
    source, model = case
    fact = model.fact()
    expected = [("customer_key", sum(f["customer"] is None for f in fact)),
                ("product_key", sum(f["product"] is None for f in fact)),
                ("date_key", sum(f["ts"] is None for f in fact)),
                ("location_key", sum(f["location"] is None for f in fact))]
    assert_same_rows(rows_of(jobs.check_unmatched_keys(spark, source)), expected, ordered=True)


def test_row_reconciliation(spark, case):
    source, model = case
    orders = Counter(o["order_id"] for o in model.orders)
    joined = sum(max(1, orders[i["order_id"]]) for i in model.items)
    expected = [
        ("dedup_customers", len(model.customers), len(model.dim_customer())),
        ("dedup_products", len(model.products), len(model.dim_product())),
        ("distinct_purchase_times", len(model.orders), len(set(_values(model.orders, "ts")))),
        ("distinct_locations", len(model.customers),
         len({(c["customer_city"], c["customer_state"]) for c in model.customers})),
        ("join_orders", len(model.items), joined),
        ("join_customers", joined, len(model.fact()))]
    assert_same_rows(rows_of(jobs.row_reconciliation(spark, source)), expected)


def test_fact_fanout(spark, case):
    source, model = case
    key = lambda r: (r["order_id"], r["order_item_id"])
    items, fact = Counter(map(key, model.items)), Counter(map(key, model.fact()))
    expected = [(*k, n, fact[k]) for k, n in items.items() if fact[k] > n]
    assert expected
    assert_same_rows(rows_of(jobs.fact_fanout(spark, source)), expected)


def test_clean_layer_stats(spark, case):
    source, model = case
    cents = [_cents(x) for x in _values(model.items, "total_amount")]
    days = _values(model.orders, "days")
    found = jobs.clean_layer_stats(spark, source).collect()
    assert len(found) == 1
    assert found[0]["total_item_value"] == pytest.approx(sum(cents) / 100, rel=1e-12)
    assert found[0]["mean_item_value"] == pytest.approx(sum(cents) / 100 / len(cents), rel=1e-12)
    assert found[0]["delivery_days_count"] == len(days)
    assert found[0]["mean_delivery_days"] == pytest.approx(sum(days) / len(days), rel=1e-12)


def test_category_frequencies(spark, case):
    source, model = case
    bands = ["Luxury" if p is None or p > 500 else "Premium" if p > 200 else
             "Mid-Range" if p > 50 else "Budget" for p in (i["price"] for i in model.items)]
    found = rows_of(jobs.category_frequencies(spark, source))
    expected = [("price_category", v, n) for v, n in Counter(bands).items()]
    for attribute, rows in (("weight_category", model.products), ("order_status", model.orders),
                            ("customer_region", model.customers)):
        expected += [(attribute, v, n) for v, n in Counter(_values(rows, attribute)).items()]
    assert_same_rows(found, expected)


def test_dimension_profile(spark, case):
    source, model = case
    times = _values(model.orders, "ts")
    expected = [(min(times), max(times), tuple(sorted({t.year for t in times})),
                 len(set(_values(model.customers, "customer_state"))))]
    assert_same_rows(rows_of(jobs.dimension_profile(spark, source)), expected)
