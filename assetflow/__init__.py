"""assetflow: portfolio analytics on Spark.

From upsert change logs of cash balances, holdings, price quotes and a
deposit/withdrawal ledger, assetflow computes each account's value, its
profit and the trend of both, as batch DataFrame jobs and Structured
Streaming queries with the same semantics.

Layout:
    sources/    decoding of upsert topics and captured row changes
    operators/  DataFrame -> DataFrame building blocks (compaction, windows,
                valuation, running sums, trends, bulk account updates)
    functions/  column-expression helpers (strict JSON, time)
    sinks/      versioned, atomically committed table and topic sinks
    plans/      end-to-end jobs over a folder of parquet tables
    streaming/  Structured Streaming forms of the jobs
"""

__all__ = ["session"]
