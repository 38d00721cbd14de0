"""Reference SQL (DuckDB dialect) for the account queries of
``assetflow.plans.accounts``, written independently of the DataFrame code,
over the input tables registered as views under their names. Tests compare
each query with its SQL."""

_PRICED_HOLDINGS = """
priced AS (
  SELECT h.uid, SUM(COALESCE(h.quantity, 0) * q.price) AS pos
  FROM holdings h JOIN stock_quotes q ON h.stock_id = q.stock_id
  WHERE q.price IS NOT NULL GROUP BY h.uid),
asset AS (
  SELECT u.uid, COALESCE(c.cash_value, 0) AS cash_value, COALESCE(p.pos, 0) AS position_value,
         COALESCE(c.cash_value, 0) + COALESCE(p.pos, 0) AS total_value
  FROM (SELECT uid FROM cash_balances UNION SELECT uid FROM priced) u
  LEFT JOIN cash_balances c ON c.uid = u.uid LEFT JOIN priced p ON p.uid = u.uid)"""

STATE_USER_ASSET_SQL = f"WITH {_PRICED_HOLDINGS} SELECT * FROM asset"

STATE_USER_PROFIT_SQL = f"""
WITH {_PRICED_HOLDINGS},
net AS (SELECT uid, SUM(COALESCE(inout_value, 0)) AS net FROM ledger_entries GROUP BY uid)
SELECT u.uid, COALESCE(a.total_value, 0) - COALESCE(n.net, 0) AS profit_value
FROM (SELECT uid FROM asset UNION SELECT uid FROM net) u
LEFT JOIN asset a ON a.uid = u.uid LEFT JOIN net n ON n.uid = u.uid"""

UPSERT_QUOTES_SQL = """
WITH r AS (
  SELECT stock_id, price, row_number() OVER (PARTITION BY stock_id
         ORDER BY requested_ts DESC, request_id DESC) AS rn
  FROM quote_requests WHERE price IS NOT NULL)
SELECT COALESCE(q.stock_id, r.stock_id) AS stock_id,
       CASE WHEN r.stock_id IS NOT NULL THEN r.price ELSE q.price END AS price
FROM stock_quotes q FULL OUTER JOIN (SELECT * FROM r WHERE rn = 1) r ON q.stock_id = r.stock_id"""

_ORDERS = """
o AS (SELECT DISTINCT ON (order_id) * FROM trade_orders ORDER BY order_id),
checked AS (
  SELECT o.*, q.price,
         CASE WHEN q.stock_id IS NULL THEN 'no_quote' WHEN q.price IS NULL THEN 'null_price'
              WHEN o.quantity IS NULL THEN 'null_quantity' END AS reason
  FROM o LEFT JOIN stock_quotes q ON q.stock_id = o.stock_id),
ok AS (SELECT * FROM checked WHERE reason IS NULL)"""

TRADE_REJECTS_SQL = f"""
WITH {_ORDERS}
SELECT order_id, uid, stock_id, quantity, placed_ts, reason FROM checked WHERE reason IS NOT NULL"""

APPLY_TRADES_CASH_SQL = f"""
WITH {_ORDERS},
spend AS (SELECT uid, SUM(quantity * price) AS s FROM ok GROUP BY uid)
SELECT COALESCE(c.uid, s.uid) AS uid,
       CASE WHEN s.uid IS NULL THEN c.cash_value ELSE COALESCE(c.cash_value, 0) - s.s END AS cash_value
FROM cash_balances c FULL OUTER JOIN spend s ON c.uid = s.uid"""

APPLY_TRADES_HOLDINGS_SQL = f"""
WITH {_ORDERS},
moved AS (SELECT uid, stock_id, SUM(quantity) AS m FROM ok GROUP BY uid, stock_id)
SELECT COALESCE(h.uid, m.uid) AS uid, COALESCE(h.stock_id, m.stock_id) AS stock_id,
       CASE WHEN m.uid IS NULL THEN h.quantity ELSE COALESCE(h.quantity, 0) + m.m END AS quantity
FROM holdings h FULL OUTER JOIN moved m ON h.uid = m.uid AND h.stock_id = m.stock_id"""

AMEND_INOUT_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM ledger_requests ORDER BY request_id),
a AS (SELECT inout_id, inout_type, inout_value, row_number() OVER (PARTITION BY inout_id
      ORDER BY requested_ts DESC, request_id DESC) AS rn
      FROM r WHERE action = 'amend' AND inout_value IS NOT NULL)
SELECT l.id, l.uid, CASE WHEN a.inout_id IS NULL THEN l.inout_type ELSE a.inout_type END AS inout_type,
       CASE WHEN a.inout_id IS NULL THEN l.inout_value ELSE a.inout_value END AS inout_value
FROM ledger_entries l LEFT JOIN (SELECT * FROM a WHERE rn = 1) a ON a.inout_id = l.id"""

APPEND_INOUT_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM ledger_requests ORDER BY request_id),
a AS (SELECT inout_id, uid, inout_type, inout_value, row_number() OVER (PARTITION BY inout_id
      ORDER BY requested_ts, request_id) AS rn
      FROM r WHERE action = 'add' AND inout_value IS NOT NULL
        AND inout_id NOT IN (SELECT id FROM ledger_entries))
SELECT id, uid, inout_type, inout_value FROM ledger_entries
UNION ALL SELECT inout_id, uid, inout_type, inout_value FROM a WHERE rn = 1"""

QUOTE_UPDATE_REVALUATION_SQL = STATE_USER_ASSET_SQL.replace(
    "JOIN stock_quotes q", f"JOIN ({UPSERT_QUOTES_SQL}) q")

SQL_BY_QUERY = {
    "state_user_asset": STATE_USER_ASSET_SQL,
    "state_user_profit": STATE_USER_PROFIT_SQL,
    "upsert_quotes": UPSERT_QUOTES_SQL,
    "trade_rejects": TRADE_REJECTS_SQL,
    "apply_trades_cash": APPLY_TRADES_CASH_SQL,
    "apply_trades_holdings": APPLY_TRADES_HOLDINGS_SQL,
    "amend_inout": AMEND_INOUT_SQL,
    "append_inout": APPEND_INOUT_SQL,
    "quote_update_revaluation": QUOTE_UPDATE_REVALUATION_SQL,
}

KEYS = {
    "state_user_asset": ["uid"], "state_user_profit": ["uid"], "upsert_quotes": ["stock_id"],
    "trade_rejects": ["order_id"], "apply_trades_cash": ["uid"], "apply_trades_holdings": ["uid", "stock_id"],
    "amend_inout": ["id"], "append_inout": ["id"], "quote_update_revaluation": ["uid"],
}
