"""tickledger: crypto-asset price feeds and wallet ledgers as Spark DataFrame jobs.

The package turns landed provider responses into a partitioned price time series,
answers range, rollup and quality questions over that series, and pairs wallet
withdrawals with deposits to find transfers.  Every operator takes and returns
DataFrames and is built from Spark's own DataFrame API, so Catalyst plans it and
the work runs on the executors.

Layout:
    sources/    table readers, response and upload decoding, the price store sink
    functions/  column expressions shared by several operators
    operators/  the DataFrame transformations
    plans/      runnable jobs: read the tables of a data folder and run one query
    streaming/  Structured Streaming versions of the ingest, quarantine, rollup and matcher
"""

__version__ = "0.1.0"
