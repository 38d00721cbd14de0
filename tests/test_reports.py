"""Gains, statements, market values and audits against plain loops over the rows."""

from bisect import bisect_right
from collections import defaultdict, deque

import pytest

import model as M
from helpers import assert_same, rows_of
from assetflow.operators import valuation as V
from assetflow.operators.audit import differences
from assetflow.operators.gains import holding_gains
from assetflow.operators.scan import configure_chunking
from assetflow.schemas import CASH, INOUT, POSITION, QUOTE
from assetflow.sources import topics as T


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    base = f"{data_root}/{request.param}"
    records = spark.read.parquet(f"{base}/topic_records.parquet")
    configure_chunking(records)
    raw = rows_of(records)
    return base, T.topic_logs(records), {t: M.decode(raw, t) for t in (CASH, POSITION, QUOTE, INOUT)}, max(r["timestamp"] for r in raw)


def usable(quotes):
    return [q for q in quotes if not q["is_delete"] and q["price"] is not None]


def held(row):
    return 0.0 if row["is_delete"] else row["quantity"] or 0.0


def by_key(rows, *keys):
    out = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["seq"]):
        out[tuple(r[k] for k in keys)].append(r)
    return out


def gains_of(valued, price_now):
    """Match shares one lot at a time."""
    out = []
    for (uid, stock), rows in by_key(valued, "uid", "stock_id").items():
        before, lots, realized = 0.0, deque(), 0.0      # open lots: [signed quantity, price]
        for r in rows:
            left, before = held(r) - before, held(r)
            while abs(left) > 1e-9 and lots and lots[0][0] * left < 0:
                lot = lots[0]
                n = min(abs(left), abs(lot[0]))
                realized += n * (r["price"] - lot[1]) * (1 if left < 0 else -1)
                left += n if left < 0 else -n
                lot[0] += -n if lot[0] > 0 else n
                if abs(lot[0]) < 1e-9:
                    lots.popleft()
            if abs(left) > 1e-9:
                lots.append([left, r["price"]])
        cost = sum(q * p for q, p in lots)
        market = before * price_now[stock]
        out.append({"uid": uid, "stock_id": stock, "quantity": before, "market_value": market, "cost_value": cost,
                    "realized_gain": realized, "unrealized_gain": market - cost})
    return out


def cents_same(got, want, keys, values):
    """Equal up to the rounding to cents."""
    got, want = ({tuple(r[k] for k in keys): r for r in rows} for rows in (got, want))
    assert got.keys() == want.keys()
    for k, r in want.items():
        for v in values:
            assert abs(got[k][v] - r[v]) < 0.0101 + 1e-9 * abs(r[v]), (k, v, got[k], r)


def prices_now(quotes):
    return {stock: rows[-1]["price"] for (stock,), rows in by_key(usable(quotes), "stock_id").items()}


def test_short_sales_and_fractions(spark):
    changes = [(1, 10.0), (2, 4.0), (3, -2.5), (4, 0.25), (5, None), (6, 1.5)]
    rows = [{"uid": 1, "stock_id": "A", "quantity": q, "price": 10.0 + seq, "is_delete": False, "seq": seq} for seq, q in changes]
    valued = spark.createDataFrame([tuple(r.values()) for r in rows],
                                   "uid long, stock_id string, quantity double, price double, is_delete boolean, seq long")
    quotes = spark.createDataFrame([("A", 30.0, False, 9)], "stock_id string, price double, is_delete boolean, seq long")
    got = rows_of(holding_gains(valued, quotes))
    cents_same(got, gains_of(rows, {"A": 30.0}), ["uid", "stock_id"], ["quantity", "cost_value", "realized_gain", "unrealized_gain"])
    bought = [(h - b, 10.0 + s) for (s, h), b in zip([(s, q or 0.0) for s, q in changes], [0.0] + [q or 0.0 for _, q in changes])]
    both = got[0]["realized_gain"] + got[0]["unrealized_gain"]
    assert abs(both - (got[0]["market_value"] - sum(n * p for n, p in bought))) < 0.02


def test_market_changes(case):
    _, logs, rows, _ = case
    cash, holdings, quotes = by_key(rows[CASH], "uid"), by_key(rows[POSITION], "uid", "stock_id"), by_key(usable(rows[QUOTE]), "stock_id")

    def last(rows, ts):
        n = bisect_right(rows, ts, key=lambda r: r["ts"])
        return rows[n - 1] if n else None
    of_user, moments = defaultdict(dict), defaultdict(set)
    for (uid,), rs in cash.items():
        moments[uid] |= {r["ts"] for r in rs}
    for (uid, stock), rs in holdings.items():
        prices = quotes.get((stock,), [])
        of_user[uid][stock] = rs
        moments[uid] |= {r["ts"] for r in rs if last(prices, r["ts"])}
        for q in prices:
            r = last(rs, q["ts"])
            if r and not r["is_delete"]:
                moments[uid].add(q["ts"])
    want = []
    for uid, times in moments.items():
        for n, ts in enumerate(sorted(times), start=1):
            c = last(cash.get((uid,), []), ts)
            value = 0.0 if c is None or c["is_delete"] else c["cash_value"] or 0.0
            for stock, rs in of_user[uid].items():
                r, q = last(rs, ts), last(quotes.get((stock,), []), ts)
                value += held(r) * q["price"] if r and q else 0.0
            want.append({"uid": uid, "seq": n, "ts": ts, "total_value": value})
    got = rows_of(V.market_changes(logs[CASH], logs[POSITION], logs[QUOTE]))
    assert_same(got, want, ["uid", "seq"], ["ts"])
    cents_same(got, want, ["uid", "seq"], ["total_value"])


def test_differences(spark):
    schema = "uid long, stock_id string, quantity double"
    old = spark.createDataFrame([(1, "A", 1.0), (2, "A", None), (3, "A", None), (4, "a", 1.0), (5, "A", 1.0), (5, "A", 1.0)], schema)
    new = spark.createDataFrame([(1, "A", 1.0), (2, "A", 0.0), (3, "A", None), (4, "A", 1.0), (5, "A", 2.0)], schema)
    assert {tuple(r) for r in differences(old, new, ["uid", "stock_id"], ["quantity"]).collect()} == {
        ("2|A", "changed"), ("4|a", "missing"), ("4|A", "extra"), ("5|A", "changed")}
    assert differences(old, old, ["uid", "stock_id"], ["quantity"]).isEmpty()
