"""Account queries against their reference SQL run by DuckDB."""

import duckdb
import pytest

from helpers import assert_same, rows_of, to_utc
from assetflow.operators import accounts as A
from assetflow.plans import accounts
from assetflow.plans.accounts_sql import KEYS, SQL_BY_QUERY

TABLES = ["cash_balances", "holdings", "stock_quotes", "ledger_entries", "trade_orders",
          "quote_requests", "ledger_requests"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
def test_query_matches_sql(spark, folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(SQL_BY_QUERY[name])
    cols = [d[0] for d in cur.description]
    want = [{c: to_utc(v) for c, v in zip(cols, row)} for row in cur.fetchall()]
    got = rows_of(getattr(accounts, name)(spark, folder))
    assert_same(got, want, KEYS[name], [c for c in cols if c not in KEYS[name]])


def test_orders_for_nothing_still_open_accounts(spark):
    """Users and pairs whose only orders are for 0 get a row, and a null becomes 0."""
    orders = spark.createDataFrame([(1, 10, "A", 0.0), (2, 20, "A", 0.0), (3, 30, "A", 2.0), (4, 30, "A", -2.0), (4, 30, "A", -2.0),
                                    (5, 40, "A", None), (6, 50, "none", 0.0)],
                                   "order_id long, uid long, stock_id string, quantity double")
    priced = A.price_orders(orders, spark.createDataFrame([("A", 5.0)], "stock_id string, price double"))
    cash = A.apply_cash(spark.createDataFrame([(10, None), (40, None), (60, 7.0)], "uid long, cash_value double"), priced)
    assert {tuple(r) for r in cash.collect()} == {(10, 0.0), (20, 0.0), (30, 0.0), (40, None), (60, 7.0)}
    holdings = spark.createDataFrame([(10, "A", None), (40, "A", None)], "uid long, stock_id string, quantity double")
    assert {tuple(r) for r in A.apply_holdings(holdings, priced).collect()} == {
        (10, "A", 0.0), (20, "A", 0.0), (30, "A", 0.0), (40, "A", None)}
