import datetime as dt
import os
import random

import numpy as np
import pytest

from orrery.functions.vectors import distances
from orrery.operators import retail
from orrery.plans import retail_jobs
from tests.conftest import duck, duck_rows, spark_rows

CASES = [
    (retail_jobs.positive_quantity_lines, retail_jobs.POSITIVE_QUANTITY_LINES_SQL),
    (retail_jobs.country_lines, retail_jobs.COUNTRY_LINES_SQL),
    (retail_jobs.product_customer_pairs, retail_jobs.PRODUCT_CUSTOMER_PAIRS_SQL),
    (retail_jobs.product_popularity, retail_jobs.PRODUCT_POPULARITY_SQL),
    (retail_jobs.top_products, retail_jobs.TOP_PRODUCTS_SQL),
    (retail_jobs.popularity_listing, retail_jobs.POPULARITY_LISTING_SQL),
    (retail_jobs.retail_run_counts, retail_jobs.RETAIL_RUN_COUNTS_SQL),
    (retail_jobs.popularity_by_country, retail_jobs.POPULARITY_BY_COUNTRY_SQL),
    (retail_jobs.top_products_per_country, retail_jobs.TOP_PRODUCTS_PER_COUNTRY_SQL),
    (retail_jobs.monthly_product_popularity, retail_jobs.MONTHLY_PRODUCT_POPULARITY_SQL),
    (retail_jobs.top_products_by_month, retail_jobs.TOP_PRODUCTS_BY_MONTH_SQL),
    (retail_jobs.top_products_described, retail_jobs.TOP_PRODUCTS_DESCRIBED_SQL),
    (retail_jobs.customer_breadth, retail_jobs.CUSTOMER_BREADTH_SQL),
    (retail_jobs.invoice_quality_report, retail_jobs.INVOICE_QUALITY_REPORT_SQL),
    (retail_jobs.basket_companions, retail_jobs.BASKET_COMPANIONS_SQL),
    (retail_jobs.customer_recommendations, retail_jobs.CUSTOMER_RECOMMENDATIONS_SQL),
    (retail_jobs.net_popularity, retail_jobs.NET_POPULARITY_SQL),
    (retail_jobs.customer_retention, retail_jobs.CUSTOMER_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(tables):
        pytest.skip(f"{tables} is absent")
    assert spark_rows(job(spark, tables)) == duck_rows(duck(tables), sql)


@pytest.mark.parametrize("country", ["Aldoria", "Brevania", "aldoria", "Brevania "])
def test_country_parameter(spark, sf01, country):
    lit = country.replace("'", "''")
    sql = f"""SELECT product_id, COUNT(DISTINCT customer_id) AS popularity FROM invoice_lines
              WHERE quantity > 0 AND customer_id IS NOT NULL AND country = '{lit}' GROUP BY product_id"""
    got = spark_rows(retail_jobs.product_popularity(spark, sf01, country=country))
    assert got == duck_rows(duck(sf01), sql)


def _lines(spark, rows):
    schema = ("invoice_id string, product_id string, description string, quantity int, invoice_ts timestamp, "
              "unit_price double, customer_id bigint, country string, loaded_at timestamp")
    ts = dt.datetime(2024, 3, 1, 10, 0, 0)
    full = [(r[0], r[1], "d", r[2], ts, 1.0, r[3], r[4], ts) for r in rows]
    return spark.createDataFrame(full, schema)


def test_returns_never_cancel_and_pairs_dedupe(spark):
    lines = _lines(spark, [
        ("1", "A", 2, 7, "Italy"),
        ("C2", "A", -2, 7, "Italy"),   # a return of the same purchase
        ("3", "A", 1, 7, "Italy"),     # a repeat purchase
        ("4", "A", 0, 8, "Italy"),     # zero quantity never qualifies
        ("5", "A&B", 1, 9, "italy"),   # codes with '&' stay whole; lower case is its own country
        ("6", "B", 3, None, "Italy"),  # guest checkout
        ("7", "10", 1, 9, "Italy"),
        ("8", "9", 1, 9, "Italy"),
    ])
    pop = {r["product_id"]: r["popularity"] for r in retail.product_popularity(lines).collect()}
    assert pop == {"A": 1, "A&B": 1, "10": 1, "9": 1}
    italy = {r["product_id"]: r["popularity"] for r in retail.product_popularity(lines, "Italy").collect()}
    assert italy == {"A": 1, "10": 1, "9": 1}
    listing = [r["product_id"] for r in retail.popularity_listing(lines).orderBy("position").collect()]
    assert listing == ["10", "9", "A", "A&B"]
    counts = retail.run_counts(lines).collect()[0]
    assert (counts["input_rows"], counts["pairs"]) == (8, 4)


def test_top_cuts_inside_ties_and_rejects_bad_h(spark):
    lines = _lines(spark, [("1", p, 1, c, "X") for p, c in [("B", 1), ("A", 2), ("C", 3), ("A", 4), ("B", 5)]])
    top = [(r["rank"], r["product_id"], r["popularity"]) for r in retail.top_products(lines, 1).collect()]
    assert top == [(1, "A", 2)]
    more = [r["product_id"] for r in retail.top_products(lines, 10).orderBy("rank").collect()]
    assert more == ["A", "B", "C"]
    with pytest.raises(ValueError):
        retail.top_products(lines, 0)


def test_approximations_within_bounds(spark, sf01):
    con = duck(sf01)
    exact = dict(con.execute(retail_jobs.PRODUCT_POPULARITY_SQL).fetchall())
    est = {r["product_id"]: r["estimate"] for r in retail_jobs.approx_product_popularity(spark, sf01).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[p] - exact[p]) <= 0.10 * exact[p] for p in exact)
    assert close >= 0.95 * len(exact)
    assert all(abs(est[p] - exact[p]) <= 0.25 * exact[p] for p in exact)
    pairs = con.execute(retail_jobs.RETAIL_RUN_COUNTS_SQL).fetchall()[0]
    row = retail_jobs.approx_pair_count(spark, sf01).collect()[0]
    assert row["input_rows"] == pairs[0]
    assert abs(row["estimate"] - pairs[1]) <= 0.05 * pairs[1]
    top = retail_jobs.approx_top_products(spark, sf01).collect()
    ranked = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0]))
    t = ranked[min(10, len(ranked)) - 1][1]
    assert len({r["product_id"] for r in top}) == min(10, len(exact))
    for r in top:
        assert exact[r["product_id"]] >= 0.8 * t
        assert abs(r["estimate"] - exact[r["product_id"]]) <= 0.25 * exact[r["product_id"]]


def test_companions_on_an_invoice_with_most_products(spark):
    # One made-up invoice holds far more products than one block pairs, the others a few of them.
    sold = {"big": list(range(200)), "a": [3, 150, 199], "b": [3, 150], "c": [7], "d": [199, 3, 300]}
    lines = _lines(spark, [(i, f"P{p:03d}", 1, 1, "X") for i, ps in sold.items() for p in ps + ps[:1]])
    counts = {}
    for products in sold.values():
        for a in products:
            for b in products:
                if a != b:
                    counts.setdefault(f"P{a:03d}", {}).setdefault(f"P{b:03d}", []).append(1)
    want = []
    for a, found in counts.items():
        ranked = sorted(((-len(n), b) for b, n in found.items()))[:4]
        want += [(a, rank, b, -n) for rank, (n, b) in enumerate(ranked, 1)]
    assert sorted(map(tuple, retail.basket_companions(lines, 4).collect())) == sorted(want)


def test_returns_are_followed_line_by_line(spark):
    # Made-up purchases and returns over a few days, many of them at the same moment.
    rng = random.Random(5)
    start = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(600):
        ts = start + dt.timedelta(hours=8 * rng.randrange(20))
        rows.append((str(i), rng.choice("ABC"), "d", rng.randint(-6, 5), ts, 1.0, rng.choice([None, 1, 2, 3, 4]), "X", ts))
    rows += rows[:50]
    want = {}
    for product in "ABC":
        buyers = keepers = returned = unmatched = 0
        for customer in (1, 2, 3, 4):
            moves = sorted({r for r in rows if r[1] == product and r[6] == customer}, key=lambda r: (r[4], r[3] <= 0))
            held = 0
            for move in moves:
                back = min(held, max(-move[3], 0))
                returned += back
                unmatched += max(-move[3], 0) - back
                held += max(move[3], 0) - back
            buyers += any(m[3] > 0 for m in moves)
            keepers += held > 0
        want[product] = (buyers, keepers, returned, unmatched)
    lines = spark.createDataFrame(rows, _lines(spark, []).schema)
    assert {r[0]: tuple(r[1:]) for r in retail.net_popularity(lines).collect()} == want


def test_customers_are_grouped_by_season(spark, sf001):
    rows = retail_jobs.customer_season_groups(spark, sf001, k=5).collect()
    found = {r["customer_id"]: r for r in rows}
    bought = duck(sf001).execute("""
        SELECT customer_id, month(timezone('UTC', invoice_ts)) AS m, COUNT(DISTINCT product_id)
        FROM invoice_lines WHERE quantity > 0 AND customer_id IS NOT NULL GROUP BY ALL
    """).fetchall()
    profiles = {}
    for customer, month, products in bought:
        profiles.setdefault(customer, np.zeros(12))[month - 1] = products
    ids = sorted(profiles)
    at = np.array([profiles[i] / profiles[i].sum() for i in ids])
    assert sorted(found) == ids and len(rows) == len(ids)
    assert [found[i]["profile"] for i in ids] == at.tolist()
    apart = distances(at.T[:, :, None], at.T[:, None, :])
    picks = [0]
    while len(picks) < 5:
        picks.append(int(apart[picks].min(axis=0).argmax()))
    assert [found[i]["center_id"] for i in ids] == [ids[picks[p]] for p in apart[picks].argmin(axis=0)]
    assert [found[i]["distance"] for i in ids] == apart[picks].min(axis=0).tolist()


@pytest.mark.parametrize("job", [retail.net_popularity, retail.quality_report])
def test_lines_are_dealt_out_before_copies_are_sought(spark, job):
    lines = _lines(spark, [("1", "A", 2, 1, "X")] * 3 + [("2", "A", 1, None, "X")])
    result = job(lines)
    plan = result._jdf.queryExecution().executedPlan().toString()
    # The plan lists its first steps last: no task that reads lines gathers them.
    assert 0 < plan.rfind("Aggregate") < plan.rfind("Exchange")
    assert result.count() == 1
