"""candlestack: market-bar (OHLCV) analytics as Spark DataFrame jobs.

Stored hourly candlesticks ("bars") and raw paged answers of a bar download
service go in; typed fact tables, daily KPIs, a data-quality report, z-score
anomaly events and dashboard report tables come out.  Every operator is a
plain ``DataFrame -> DataFrame`` function built from Spark SQL expressions,
so Catalyst plans, prunes and pushes down the whole chain.

Layout:

* ``candlestack.schemas``    -- table schemas, defaults and published orders
* ``candlestack.functions``  -- column expressions (time buckets, symbol split,
  rolling statistics with a minimum count, guarded z-scores)
* ``candlestack.sources``    -- readers and writers: Parquet tables, raw pages,
  CSV export, versioned table sets, the parallel paged download
* ``candlestack.operators``  -- table-level operators (daily KPIs, quality,
  anomalies, reports, merges, request planning)
* ``candlestack.plans``      -- multi-table jobs that write their outputs
* ``candlestack.streaming``  -- Structured Streaming versions of the jobs
* ``candlestack.queries``    -- named queries over a folder of input tables
"""

__version__ = "0.1.0"
