"""Daily figures and places against row-by-row versions."""

from __future__ import annotations

import datetime as dt
import unicodedata
from bisect import bisect_left
from collections import Counter, defaultdict
from math import isnan
from statistics import median

import pytest
from test_brute_force import PERIOD, _buyers, _parse, case

from helpers import assert_same_rows, rows_of
from orderhouse import jobs
from orderhouse.plans import places
from orderhouse.sources.store import TableStore

DAY = dt.timedelta(days=1)


def _days(found):
    first, last = min(found), max(found)
    return [first + i * DAY for i in range((last - first).days + 1)]


def test_active_buyers(spark, case):
    source, model = case
    buyer_of, bought = _buyers(model), defaultdict(set)
    for o in model.orders:
        if (o["order_status"] == "Delivered" and o["ts"] and PERIOD[0] <= o["ts"] <= PERIOD[1]
                and o["customer_id"] in buyer_of):
            bought[o["ts"].date()].add(buyer_of[o["customer_id"]])
    expected, known = [], set()
    for day in _days(bought):
        active = [len(set().union(*(bought.get(day - i * DAY, ()) for i in range(n))))
                  for n in (30, 365)]
        new = bought.get(day, set()) - known
        known |= new
        expected.append((day, *active, len(new)))
    assert_same_rows(rows_of(jobs.active_buyers(spark, source)), expected)


def test_order_backlog(spark, case):
    source, model = case
    region_of = {c["customer_id"]: c["customer_region"]
                 for c in model.firsts(model.customers, "customer_id") if c["customer_id"]}
    latest = {o["order_id"]: o for o in model.orders if o["order_id"]}
    taken = []
    for o in latest.values():
        approved, handed, delivered = (_parse(o[c]) for c in (
            "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"))
        if (o["ts"] is None or not PERIOD[0] <= o["ts"] <= PERIOD[1]
                or o["order_status"] in ("Canceled", "Unavailable")
                or o["order_status"] == "Delivered" and delivered is None):
            continue
        taken.append((region_of.get(o["customer_id"], "Other"),
                      *(t.date() if t else dt.date.max for t in (o["ts"], approved, handed,
                                                                 delivered))))
    counts = Counter()
    days = _days([t[1] for t in taken])
    for region, bought, approved, handed, delivered in taken:
        day = bought
        while day <= days[-1] and day < delivered:
            counts[day, region, 2 if handed <= day else 1 if approved <= day else 0] += 1
            day += DAY
    expected = [(day, region, *(counts[day, region, i] for i in range(3)))
                for day in days for region in {t[0] for t in taken}]
    assert_same_rows(rows_of(jobs.order_backlog(spark, source)), expected)


@pytest.mark.parametrize("threshold", [4.0, 1.0])
def test_unusual_sales_days(spark, case, threshold):
    source, model = case
    category = {p["product_id"] or "\x00missing": p["product_category_name"]
                for p in reversed(model.products)}
    sold = defaultdict(lambda: defaultdict(set))
    for f in model.fact():
        if f["product"] and f["order_id"] and f["ts"] and PERIOD[0] <= f["ts"] <= PERIOD[1]:
            sold[category[f["product"]]][f["ts"].date()].add(f["order_id"])
    days = _days([d for own in sold.values() for d in own])
    expected = []
    for name, own in sold.items():
        for day in days:
            around = [len(own.get(day + 7 * i * DAY, ())) for i in range(-8, 9)
                      if i and days[0] <= day + 7 * i * DAY <= days[-1]]
            if around:
                middle = median(around)
                spread = max(1, median(abs(n - middle) for n in around))
                score = (len(own.get(day, ())) - middle) / spread
                if abs(score) > threshold:
                    expected.append((name, day, len(own.get(day, ())), float(middle),
                                     float(spread), float(f"{score:.12g}")))
    assert expected or threshold > 1
    assert_same_rows(rows_of(jobs.unusual_sales_days(spark, source, threshold)), expected)


def test_price_before_order(spark, case):
    source, model = case
    bought = {o["order_id"]: o["ts"] for o in model.orders if o["order_id"]}
    lines, known = set(), defaultdict(dict)
    for i in model.items:
        ts = bought.get(i["order_id"])
        if i["product_id"] and ts and PERIOD[0] <= ts <= PERIOD[1]:
            price = i["price"]
            lines.add((i["order_id"], i["order_item_id"], i["product_id"], ts,
                       None if price is None or isnan(price) else price))
            if price is not None and price > 0:
                own = known[i["product_id"]]
                own[ts] = max(price, own.get(ts, 0))
    times = {product: sorted(own) for product, own in known.items()}
    expected = []
    for line in lines:
        earlier = bisect_left(times.get(line[2], []), line[3])
        before = known[line[2]][times[line[2]][earlier - 1]] if earlier else None
        expected.append((*line, before))
    assert any(row[-1] not in (None, row[-2]) for row in expected)
    assert_same_rows(rows_of(jobs.price_before_order(spark, source)), expected)


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def _corrections(rows, max_edits, ratio):
    seen = defaultdict(set)
    for key, state, city in rows:
        if None not in (key, state, city):
            seen[state, city].add(key)
    core = {k: "".join(c for c in unicodedata.normalize("NFD", k[1].lower())
                       if unicodedata.category(c)[0] in "LN") for k in seen}
    found = []
    for (state, city), own in seen.items():
        close = [(-len(seen[k]), k[1]) for k in seen
                 if k[0] == state and k[1] != city and core[k] and core[state, city]
                 and len(seen[k]) >= ratio * len(own)
                 and abs(len(core[k]) - len(core[state, city])) <= max_edits
                 and _edits(core[k], core[state, city]) <= max_edits]
        if close:
            found.append((state, city, len(own), min(close)[1], -min(close)[0]))
    return found


@pytest.mark.parametrize("ratio", [10, 1])
def test_city_spelling_corrections(spark, case, ratio):
    source, model = case
    rows = [(c["customer_id"], c["customer_state"], c["customer_city"]) for c in model.customers]
    assert_same_rows(rows_of(jobs.city_spelling_corrections(spark, source, ratio=ratio)),
                     _corrections(rows, 1, ratio))


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_slips_of_a_few_letters(spark, max_edits):
    """Made-up slips: left out, doubled, swapped and wrong letters, accents and hyphens."""
    slips = ["Sao Paulo", "São Paulo", "S. Paulo", "Sao Paolo", "Sa Paulo", "Soa Paulo", "Sao-Paulo",
             "Sao Pauloo", "Santos", "Santo", "-", "A", "B"]
    rows = [(f"c{i}", "SP", "Sao Paulo") for i in range(30)]
    rows += [(f"s{i}", "SP", city) for i, city in enumerate(slips)]
    rows += [("r", "RJ", "Sao Paolo"), (None, "SP", "Sao Pulo"), ("n", "SP", None)]
    customers = spark.createDataFrame(rows, "customer_id string, customer_state string, "
                                            "customer_city string")
    found = rows_of(places.city_spelling_corrections(customers, max_edits, 5))
    assert_same_rows(found, _corrections(rows, max_edits, 5))


@pytest.mark.parametrize("k", [5, 2])
def test_anonymous_sales_export(spark, case, k, tmp_path):
    source, model = case
    buyer_of = _buyers(model)
    category = {p["product_id"] or "\x00missing": p["product_category_name"]
                for p in reversed(model.products)}
    region_of = {(c["customer_city"], c["customer_state"]): c["customer_region"]
                 for c in model.customers}
    left = [(f["ts"].date().replace(day=1), *f["location"], region_of[f["location"]],
             category.get(f["product"]), f["price"], f["freight_value"], f["order_status"],
             f["delivery_time_days"], buyer_of[f["customer"]]) for f in model.fact()
            if f["ts"] and PERIOD[0] <= f["ts"] <= PERIOD[1] and f["customer"] in buyer_of]
    expected = []
    for level, shared in enumerate(((0, 1, 2), (0, 2), (0, 3))):
        buyers = defaultdict(set)
        for r in left:
            buyers[tuple(r[i] for i in shared)].add(r[-1])
        keeps = lambda r: (None not in (key := tuple(r[i] for i in shared))
                           and len(buyers[key]) >= k)
        expected += [(r[0], r[1] if level < 1 else None, r[2] if level < 2 else None, *r[3:-1])
                     for r in left if keeps(r)]
        left = [r for r in left if not keeps(r)]
    store = TableStore(spark, str(tmp_path))
    found = jobs.anonymous_sales_export(spark, source, k, store)
    floats = lambda rows: [tuple(float(f"{v:.12g}") if isinstance(v, (int, float)) else v
                                 for v in r) for r in rows]
    assert_same_rows(floats(rows_of(found)), floats(expected))
    assert rows_of(store.read("anonymous_sales_counts")) == [(len(expected), len(left))]
