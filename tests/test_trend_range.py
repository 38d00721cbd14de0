"""Range lookups read only the days that are asked for."""

import random
import re
import tempfile
from datetime import datetime, timezone
from assetflow.plans import accounts, jobs

LONG = (1 << 63) - 1


def test_lookups_equal_the_trend(spark, small):
    trend = jobs.asset_trend_job(spark, small)
    asked = spark.read.parquet(f"{small}/query_requests.parquet").where("kind = 'asset_trend'")
    want = asked.join(trend, "uid").where("ts between start_ts and end_ts").select("request_id", "uid", "ts", "asset")
    got = accounts.asset_trend_range(spark, small)
    assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()


def test_stored_trends_have_no_row_a_minute(spark, small):
    store = jobs.asset_trend_store(spark, small)
    assert 20 * store.read_table("user_asset_snapshot").count() < jobs.trend_points(store, "user_asset_snapshot", "asset").count()
