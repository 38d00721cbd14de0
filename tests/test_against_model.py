"""Spark plans against the event-by-event model on the small and the odd
tables (nulls, repeated rows, repeated keys), with and without splitting
keys into chunks."""

import os
from datetime import timedelta

import pytest

import model as M
from helpers import assert_same, rows_of
from assetflow.operators import changelog as C
from assetflow.operators import valuation as V
from assetflow.operators import windows as W
from assetflow.operators.scan import configure_chunking
from assetflow.schemas import CASH, INOUT, POSITION, QUOTE
from assetflow.sources import topics as T



@pytest.fixture(scope="module", params=[("sf0.001", None), ("sf0.001", "150"), ("odd", "400")],
                ids=lambda p: f"{p[0]}-chunk{p[1]}")
def case(request, spark, data_root):
    name, chunk = request.param
    base = f"{data_root}/{name}"
    if not os.path.exists(f"{base}/topic_records.parquet"):
        pytest.skip(f"no {name} tables")
    if chunk:
        spark.conf.set("assetflow.scan.rowsPerChunk", chunk)
    else:
        spark.conf.unset("assetflow.scan.rowsPerChunk")
    records = spark.read.parquet(f"{base}/topic_records.parquet")
    configure_chunking(records)
    raw = rows_of(records)
    logs = T.topic_logs(records)
    model_logs = {t: M.decode(raw, t) for t in (CASH, POSITION, QUOTE, INOUT)}
    yield spark, records, raw, logs, model_logs
    spark.conf.unset("assetflow.scan.rowsPerChunk")


KEYS = {CASH: ["uid", "seq"], POSITION: ["uid", "stock_id", "seq"], QUOTE: ["stock_id", "seq"],
        INOUT: ["id", "seq"]}
COLS = {CASH: ["cash_value", "is_delete", "ts"], POSITION: ["quantity", "is_delete", "ts"],
        QUOTE: ["price", "is_delete", "ts"], INOUT: ["uid", "inout_type", "inout_value", "is_delete", "ts"]}


@pytest.mark.parametrize("topic", [CASH, POSITION, QUOTE, INOUT])
def test_decode(case, topic):
    _, _, _, logs, model_logs = case
    assert_same(rows_of(logs[topic]), model_logs[topic], KEYS[topic], COLS[topic])


def test_every_record_decoded_or_quarantined(case):
    _, records, _, logs, _ = case
    distinct = T.distinct_records(records).count()
    decoded = sum(df.count() for df in logs.values())
    assert decoded + T.malformed(records).count() == distinct


def test_current_tables(case):
    _, _, _, logs, ml = case
    got = rows_of(C.latest_by_key(logs[POSITION], ["uid", "stock_id"], ["quantity"]))
    want = list(M.latest(ml[POSITION], ["uid", "stock_id"]).values())
    assert_same(got, want, ["uid", "stock_id"], ["quantity"])


def test_valuation(case):
    _, _, _, logs, ml = case
    valued, pending = V.price_positions(logs[POSITION], logs[QUOTE])
    mv, mp = M.price_positions(ml[POSITION], ml[QUOTE])
    cols = ["quantity", "price", "position_value", "is_delete", "ts"]
    assert_same(rows_of(valued), mv, ["uid", "stock_id", "seq"], cols)
    assert_same(rows_of(pending), mp, ["uid", "stock_id", "seq"], cols)


def test_asset_and_profit_updates(case):
    _, _, _, logs, ml = case
    valued = V.valued_changes(logs[POSITION], logs[QUOTE])
    updates = V.user_asset_updates(logs[CASH], valued)
    mv, mp = M.price_positions(ml[POSITION], ml[QUOTE])
    m_updates = M.asset_updates(ml[CASH], mv + mp)
    assert_same(rows_of(updates), m_updates, ["uid", "seq"],
                ["cash_value", "position_value", "total_value", "ts"])
    profit = V.user_profit_updates(updates, logs[INOUT])
    assert_same(rows_of(profit), M.profit_updates(m_updates, ml[INOUT]), ["uid", "seq"],
                ["profit_value", "ts"])
    # The current-state shortcut equals the last running row.
    last = {}
    for r in m_updates:
        if r["uid"] not in last or r["seq"] > last[r["uid"]]["seq"]:
            last[r["uid"]] = r
    assert_same(rows_of(V.current_user_asset(logs[CASH], valued)), list(last.values()), ["uid"],
                ["cash_value", "position_value", "total_value"])


def test_windows(case):
    _, _, _, logs, ml = case
    got = rows_of(W.cash_debounce(logs[CASH]))
    want = M.session_latest(ml[CASH], ["uid"], timedelta(seconds=1))
    assert_same(got, want, ["uid", "ts"], ["cash_value", "is_delete", "seq"])
    got = rows_of(W.quote_throttle(logs[QUOTE]))
    want = M.tumbling_latest([q for q in ml[QUOTE] if not q["is_delete"]], ["stock_id"], timedelta(seconds=30))
    assert_same(got, want, ["stock_id", "ts"], ["price", "seq"])
