"""Ledger validation, wallet accounting, wallet graph and upload jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickledger.operators import cost_basis, graph, recovery, transfers
from tickledger.operators import ledger as L
from tickledger.session import ensure_checkpoint_dir, output_path
from tickledger.sources import tables, uploads
from tickledger.sources.sinks import write_table

EXAMPLE_SOURCE_WALLET = "wlt_3f9c0a17e2b4"


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.wallet_ledger(spark, data_dir)


def _pairs(ledger: DataFrame) -> DataFrame:
    return transfers.detect_transfers(ledger, by=["case_id"])


def _sides(ledger: DataFrame) -> DataFrame:
    return L.pair_sides(ledger, _pairs(ledger))


def ledger_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed or repeated ledger rows with their first reason; write both outputs.

    The ledger is judged once and written in one pass, partitioned by outcome:
    ``outcome=clean`` is the clean ledger (rows passing every check) and
    ``outcome=quarantine`` the quarantined rows.  Returns the quarantine table.
    """
    judged = L.judge_rows(_ledger(spark, data_dir))
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    root = output_path(spark, "ledger_quarantine", data_dir)
    stored = write_table(judged.withColumn("outcome", outcome), root + "/judged", partition_by=["outcome"])
    return stored.filter(F.col("outcome") == "quarantine").select("seq", "case_id", "tx_id", "reason")


def duplicate_tx_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids delivered more than once, and whether the copies agree."""
    return L.duplicate_tx_ids(_ledger(spark, data_dir))


def wallet_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wallet and day: deposits, withdrawals, fees, amounts in and out."""
    return L.wallet_daily_activity(_ledger(spark, data_dir))


def wallet_pair_transfer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers and value between each ordered pair of wallets."""
    return L.wallet_pair_totals(_sides(_ledger(spark, data_dir)))


def wallet_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wallet totals, net flow and matched amounts."""
    ledger = _ledger(spark, data_dir)
    return L.wallet_net_flow(ledger, _pairs(ledger))


def transfer_match_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: deposits, withdrawals and how many were paired."""
    ledger = _ledger(spark, data_dir)
    return L.match_rate_daily(ledger, _pairs(ledger))


def _asset_prices(spark: SparkSession, data_dir: str, asset_id: int | None) -> DataFrame:
    """USD and other prices of the ledger's asset; without an id, of the smallest one in the price history."""
    history = tables.price_history(spark, data_dir)
    if asset_id is not None:
        return history.filter(F.col("metadata.id") == asset_id)
    smallest = history.agg(F.min("metadata.id").alias("_asset"))
    return history.join(F.broadcast(smallest), F.col("metadata.id") == F.col("_asset"), "left_semi")


def fifo_cost_basis(spark: SparkSession, data_dir: str, asset_id: int | None = None) -> DataFrame:
    """Proceeds and first-in-first-out cost of every sale, transfers between wallets left out.

    Transfers are the two-pass pairs and the late or reduced ones recovered from the rest.
    """
    ensure_checkpoint_dir(spark)
    ledger = _ledger(spark, data_dir)
    rows = recovery.open_rows(ledger, _pairs(ledger)).checkpoint()
    moved = recovery.late_or_reduced(rows).select(F.explode(F.array("seq_out", "seq_in")).alias("seq"))
    traded = rows.join(moved, "seq", "left_anti")
    priced = traded.join(cost_basis.prices_at(traded, _asset_prices(spark, data_dir, asset_id), F.col("metadata.id")), "time", "left")
    return cost_basis.fifo(priced)


def wallet_balance_usd_daily(spark: SparkSession, data_dir: str, asset_id: int | None = None) -> DataFrame:
    """Every wallet's balance at the end of each day and its value at the asset's last price until then."""
    balances = L.daily_balances(_ledger(spark, data_dir))
    quotes = _asset_prices(spark, data_dir, asset_id).filter((F.col("metadata.currency") == "USD") & F.col("price").isNotNull())
    closes = quotes.groupBy(F.to_date("timestamp").alias("day")).agg(F.max(F.struct("timestamp", "last_updated", "price")).alias("close"))
    # one row for each day, so the calendar's size is set by the time span
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = (balances.select("day").distinct().join(closes, "day", "full")
              .select("day", F.last("close", ignorenulls=True).over(until)["price"].alias("price_usd")))
    return balances.join(values, "day", "left").select("wallet_id", "day", "balance", "price_usd", (F.col("balance") * F.col("price_usd")).alias("value_usd"))


def transfer_value_usd(spark: SparkSession, data_dir: str, asset_id: int | None = None) -> DataFrame:
    """Detected transfers valued at the asset's latest USD price at or before the transfer.

    Without ``asset_id`` the ledger's asset is taken to be the smallest asset id of
    the price history (a one-row aggregate, joined in lazily).
    """
    ledger = _ledger(spark, data_dir)
    history = tables.price_history(spark, data_dir)
    if asset_id is None:
        smallest = history.agg(F.min("metadata.id").alias("_asset"))
        history = history.join(F.broadcast(smallest), F.col("metadata.id") == F.col("_asset"), "left_semi")
        asset = F.col("metadata.id")
    else:
        asset = asset_id
    return L.value_in_usd(_sides(ledger), history, asset)


def wallet_usd_flow_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wallet and day: detected transfers sent and received and their USD value.

    Values use the same as-of price as ``transfer_value_usd`` (the smallest asset
    id of the price history is the ledger's asset).
    """
    ledger = _ledger(spark, data_dir)
    history = tables.price_history(spark, data_dir)
    smallest = history.agg(F.min("metadata.id").alias("_asset"))
    history = history.join(F.broadcast(smallest), F.col("metadata.id") == F.col("_asset"), "left_semi")
    valued = L.value_in_usd(_sides(ledger), history, F.col("metadata.id"),
                            extra=["wallet_out", "wallet_in", "timestamp"])
    return L.wallet_usd_flow_daily(valued)


def approx_heavy_wallets(spark: SparkSession, data_dir: str, k: int = 100, support: float = 0.001) -> DataFrame:
    """The busiest wallets by row count, found without counting every wallet.

    ``freqItems`` keeps a bounded summary (at most 1/support candidates) per
    partition and merges them; it returns every wallet above ``support`` of the
    rows, plus possibly some others.  Only those candidates (a broadcast list whose
    size is bounded by 1/support) are then counted; wallets below ``support`` of the
    rows are dropped and the ``k`` largest are kept.
    """
    rows = _ledger(spark, data_dir).filter(F.col("wallet_id").isNotNull()).select("wallet_id")
    candidates = rows.freqItems(["wallet_id"], support).select(
        F.explode("wallet_id_freqItems").alias("wallet_id"))
    total = rows.count()
    counted = (rows.join(F.broadcast(candidates), "wallet_id", "left_semi")
               .groupBy("wallet_id").agg(F.count(F.lit(1)).alias("est_rows")))
    kept = counted.filter(F.col("est_rows") >= F.lit(total * support))
    return kept.orderBy(F.desc("est_rows"), "wallet_id").limit(k).select("wallet_id", "est_rows")


def approx_counterparty_counts(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct counterparties per wallet, estimated with HLL sketches.

    Each wallet's counterparties (both directions) are folded into a DataSketches
    HLL sketch; the sketch is exact while small and has a relative standard error
    of about 1.04 / sqrt(2^lg_config_k) beyond.
    """
    sides = _sides(_ledger(spark, data_dir)).filter(
        F.col("wallet_out").isNotNull() & F.col("wallet_in").isNotNull())
    links = (sides.select(F.col("wallet_out").alias("wallet_id"), F.col("wallet_in").alias("other"))
             .unionByName(sides.select(F.col("wallet_in").alias("wallet_id"), F.col("wallet_out").alias("other"))))
    sketch = F.hll_sketch_agg("other", lg_config_k)
    return links.groupBy("wallet_id").agg(F.hll_sketch_estimate(sketch).alias("est_counterparties"))


def wallet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the wallet transfer graph."""
    return graph.clusters(graph.transfer_edges(_sides(_ledger(spark, data_dir))))


def wallet_reachability(spark: SparkSession, data_dir: str, source: str = EXAMPLE_SOURCE_WALLET,
                        max_hops: int = 3) -> DataFrame:
    """Wallets reachable from ``source`` through chains of transfers, with the fewest hops."""
    return graph.reachable(graph.transfer_edges(_sides(_ledger(spark, data_dir))), source, max_hops)


def unnest_ledger_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per transaction element of every readable uploaded case."""
    rows = uploads.transactions(uploads.decode(tables.ledger_uploads(spark, data_dir)))
    return rows.drop("case_ok")


def upload_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: shape and counts of cases and usable or dropped transactions."""
    return uploads.validation_report(uploads.decode(tables.ledger_uploads(spark, data_dir)))


def detect_transfers_from_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-pass transfer pairs of every usable uploaded case; writes the pairs and two reports.

    Reports: uploads that are not readable JSON of a known shape, and cases dropped
    for a malformed transaction.
    """
    decoded = uploads.decode(tables.ledger_uploads(spark, data_dir))
    return _match_decoded(decoded, output_path(spark, "upload_transfers", data_dir), "upload_id", "uploaded_at")


def _match_decoded(decoded: DataFrame, root: str, *reported: str) -> DataFrame:
    """Pairs of all usable cases; writes them, the unreadable documents and the dropped cases under ``root``."""
    write_table(decoded.filter(F.col("shape") == "invalid").select(*reported), root + "/unreadable_uploads")
    txs = uploads.transactions(decoded)
    write_table(txs.filter(~F.col("case_ok")).groupBy("upload_id", "case_no").agg(F.count_if(~F.col("ok")).alias("bad_tuples")), root + "/dropped_cases")
    ledger = txs.filter(F.col("case_ok")).drop("ok", "case_ok")
    return write_table(transfers.detect_transfers(ledger, by=["upload_id", "case_no"]), root + "/pairs")


def detect_transfers_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Two-pass transfer pairs of every usable case in a folder of ledger files, with two reports.

    Reports: files that are not readable JSON of a known shape, and cases dropped for a malformed
    transaction.  An unusable file never stops the others.
    """
    decoded = uploads.decode(uploads.ledger_files(spark, folder))
    root = output_path(spark, "file_transfers", folder)
    return _match_decoded(decoded, root, "upload_id").withColumnRenamed("upload_id", "file")


# Reference SQL (DuckDB) for the ledger jobs.
LEDGER_QUARANTINE_SQL = """
WITH j AS (
  SELECT *,
    min(seq) OVER (PARTITION BY case_id, tx_id) AS first_id,
    min(seq) OVER (PARTITION BY case_id, tx_id, wallet_id, timestamp, direction, amount) AS first_content
  FROM wallet_ledger
),
r AS (
  SELECT seq, case_id, tx_id, CASE
    WHEN tx_id IS NULL THEN 'null_tx_id'
    WHEN direction IS NULL OR direction NOT IN ('in', 'out', 'fee') THEN 'bad_direction'
    WHEN timestamp IS NULL THEN 'null_timestamp'
    WHEN NOT regexp_full_match(timestamp, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} UTC') THEN 'nonstandard_timestamp'
    WHEN amount IS NULL THEN 'null_amount'
    WHEN isnan(amount) THEN 'nan_amount'
    WHEN first_content < seq THEN 'repeated_row'
    WHEN first_id < seq THEN 'conflicting_tx_id'
  END AS reason FROM j
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

WALLET_BALANCE_USD_DAILY_SQL = """
WITH fd AS (
  SELECT *, try_cast(left(timestamp, 10) AS DATE) AS day FROM wallet_ledger
  QUALIFY tx_id IS NULL OR row_number() OVER (PARTITION BY tx_id ORDER BY seq) = 1
),
c AS (
  SELECT wallet_id, day, CASE WHEN amount IS NULL OR isnan(amount) THEN 0 WHEN direction = 'in' THEN amount ELSE -amount END AS change
  FROM fd WHERE direction IN ('in', 'out') AND day IS NOT NULL
),
grid AS (
  SELECT wallet_id, unnest(generate_series(min(day), (SELECT max(day) FROM c), INTERVAL 1 DAY))::DATE AS day FROM c GROUP BY wallet_id
),
b AS (
  SELECT g.wallet_id, g.day, (SELECT coalesce(sum(change), 0) FROM c WHERE c.wallet_id IS NOT DISTINCT FROM g.wallet_id AND c.day <= g.day) AS balance
  FROM grid g
),
q AS (
  SELECT timestamp::TIMESTAMP::DATE AS day, price FROM price_history
  WHERE metadata.id = (SELECT min(metadata.id) FROM price_history) AND metadata.currency = 'USD' AND price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY timestamp::TIMESTAMP::DATE ORDER BY timestamp DESC, last_updated DESC NULLS LAST, price DESC) = 1
)
SELECT b.wallet_id, b.day, round(b.balance, 8) AS balance, q.price AS price_usd, round(b.balance, 8) * q.price AS value_usd
FROM b ASOF LEFT JOIN q ON b.day >= q.day
"""

DUPLICATE_TX_IDS_SQL = """
SELECT tx_id, count(*) AS rows, count(DISTINCT case_id) AS cases,
  count(DISTINCT (wallet_id, timestamp, direction, amount)) AS contents, min(seq) AS first_seq, max(seq) AS last_seq
FROM wallet_ledger WHERE tx_id IS NOT NULL GROUP BY tx_id HAVING count(*) > 1
"""

_FIRST_DELIVERIES_SQL = """
fd AS (
  SELECT * FROM wallet_ledger
  QUALIFY tx_id IS NULL OR row_number() OVER (PARTITION BY tx_id ORDER BY seq) = 1
)"""

WALLET_DAILY_ACTIVITY_SQL = "WITH" + _FIRST_DELIVERIES_SQL + """
SELECT wallet_id, strptime(left(timestamp, 10), '%Y-%m-%d')::DATE AS day,
  count(*) FILTER (WHERE direction = 'in') AS deposits,
  count(*) FILTER (WHERE direction = 'out') AS withdrawals,
  count(*) FILTER (WHERE direction = 'fee') AS fees,
  coalesce(sum(amount) FILTER (WHERE direction = 'in' AND amount IS NOT NULL AND NOT isnan(amount)), 0) AS amount_in,
  coalesce(sum(amount) FILTER (WHERE direction = 'out' AND amount IS NOT NULL AND NOT isnan(amount)), 0) AS amount_out
FROM fd WHERE timestamp IS NOT NULL AND direction IN ('in', 'out', 'fee')
GROUP BY ALL
"""

_PAIR_SIDES_SQL = """
pairs AS (%s),
firsts AS (
  SELECT case_id, tx_id, direction, wallet_id, amount, timestamp FROM wallet_ledger WHERE direction IN ('in', 'out')
  QUALIFY row_number() OVER (PARTITION BY case_id, tx_id, direction ORDER BY seq) = 1
),
sides AS (
  SELECT p.case_id, p.tx_id_out, p.tx_id_in, o.wallet_id AS wallet_out, i.wallet_id AS wallet_in, o.amount, o.timestamp
  FROM pairs p
  LEFT JOIN firsts o ON o.case_id = p.case_id AND o.direction = 'out' AND o.tx_id IS NOT DISTINCT FROM p.tx_id_out
  LEFT JOIN firsts i ON i.case_id = p.case_id AND i.direction = 'in' AND i.tx_id IS NOT DISTINCT FROM p.tx_id_in
)"""


def _with_pairs(body: str) -> str:
    from tickledger.plans.transfers import DETECT_TRANSFERS_BY_CASE_SQL
    return "WITH" + (_PAIR_SIDES_SQL % DETECT_TRANSFERS_BY_CASE_SQL) + body


WALLET_PAIR_TRANSFER_TOTALS_SQL = _with_pairs("""
SELECT wallet_out, wallet_in, count(*) AS transfers, sum(amount) AS total_amount FROM sides GROUP BY ALL
""")

_PAIRED_ROWS_SQL = """,
used AS (
  SELECT case_id, 'in' AS direction, tx_id_in AS tx_id FROM pairs
  UNION ALL SELECT case_id, 'out', tx_id_out FROM pairs
)"""

WALLET_NET_FLOW_SQL = _with_pairs(_PAIRED_ROWS_SQL + "," + _FIRST_DELIVERIES_SQL + """,
c AS (
  SELECT fd.* REPLACE (CASE WHEN NOT isnan(amount) THEN amount END AS amount), EXISTS (SELECT 1 FROM used u WHERE u.case_id = fd.case_id AND u.direction = fd.direction
                       AND u.tx_id IS NOT DISTINCT FROM fd.tx_id) AS paired
  FROM fd WHERE direction IN ('in', 'out')
)
SELECT wallet_id,
  coalesce(sum(amount) FILTER (WHERE direction = 'in'), 0) AS total_in,
  coalesce(sum(amount) FILTER (WHERE direction = 'out'), 0) AS total_out,
  coalesce(sum(amount) FILTER (WHERE direction = 'in'), 0) - coalesce(sum(amount) FILTER (WHERE direction = 'out'), 0) AS net,
  coalesce(sum(amount) FILTER (WHERE direction = 'in' AND paired), 0) AS matched_in,
  coalesce(sum(amount) FILTER (WHERE direction = 'out' AND paired), 0) AS matched_out
FROM c GROUP BY wallet_id
""")

TRANSFER_MATCH_RATE_DAILY_SQL = _with_pairs(_PAIRED_ROWS_SQL + """,
c AS (
  SELECT l.*, EXISTS (SELECT 1 FROM used u WHERE u.case_id = l.case_id AND u.direction = l.direction
                      AND u.tx_id IS NOT DISTINCT FROM l.tx_id) AS paired
  FROM wallet_ledger l WHERE direction IN ('in', 'out') AND timestamp IS NOT NULL
)
SELECT strptime(left(timestamp, 10), '%Y-%m-%d')::DATE AS day,
  count(*) FILTER (WHERE direction = 'in') AS deposits, count(*) FILTER (WHERE direction = 'out') AS withdrawals,
  count(*) FILTER (WHERE direction = 'in' AND paired) AS paired_deposits,
  count(*) FILTER (WHERE direction = 'out' AND paired) AS paired_withdrawals,
  (count(*) FILTER (WHERE paired)) / count(*) AS match_rate
FROM c GROUP BY 1
""")

_VALUED_PAIRS_SQL = """,
q AS (
  SELECT timestamp::TIMESTAMP AS q_time, last_updated, price FROM price_history
  WHERE metadata.id = (SELECT min(metadata.id) FROM price_history) AND metadata.currency = 'USD' AND price IS NOT NULL
),
t AS (
  SELECT *, coalesce(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S UTC'), try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) AS t_time
  FROM sides
),
priced AS (
  SELECT *, (SELECT price FROM q WHERE q.q_time <= t.t_time
             ORDER BY q_time DESC, last_updated DESC NULLS LAST, price DESC LIMIT 1) AS price_usd
  FROM t
),
valued AS (SELECT *, amount * price_usd AS value_usd FROM priced)"""

TRANSFER_VALUE_USD_SQL = _with_pairs(_VALUED_PAIRS_SQL + """
SELECT case_id, tx_id_out, tx_id_in, amount, price_usd, value_usd FROM valued
""")

WALLET_REACHABILITY_SQL = _with_pairs(""",
e AS (SELECT DISTINCT wallet_out AS src, wallet_in AS dst FROM sides WHERE wallet_out IS NOT NULL AND wallet_in IS NOT NULL),
h1 AS (SELECT DISTINCT dst AS w FROM e WHERE src = 'wlt_3f9c0a17e2b4'),
h2 AS (SELECT DISTINCT e.dst AS w FROM e JOIN h1 ON e.src = h1.w),
h3 AS (SELECT DISTINCT e.dst AS w FROM e JOIN h2 ON e.src = h2.w),
allh AS (SELECT w, 1 AS hops FROM h1 UNION ALL SELECT w, 2 FROM h2 UNION ALL SELECT w, 3 FROM h3)
SELECT w AS wallet_id, min(hops)::INT AS hops FROM allh WHERE w <> 'wlt_3f9c0a17e2b4' GROUP BY w
""")

_UPLOADS_SQL = """
j AS (SELECT upload_id, CASE WHEN json_valid(body) THEN body::JSON END AS v FROM ledger_uploads),
shaped AS (
  SELECT upload_id, v, CASE
      WHEN json_type(v) = 'OBJECT' AND json_type(v, '$.cases') = 'ARRAY'
        AND coalesce(list_bool_and(list_transform(from_json(v -> '$.cases', '["json"]'),
              lambda c: coalesce(json_type(c, '$.transactions') = 'ARRAY', false))), true) THEN 'cases'
      WHEN json_type(v) = 'ARRAY' THEN 'array'
      ELSE 'invalid' END AS shape
  FROM j
),
cases AS (
  SELECT upload_id, shape, c.case_no, c.txs FROM shaped,
  LATERAL (SELECT generate_subscripts(cs, 1) - 1 AS case_no, unnest(cs) AS txs
           FROM (SELECT CASE WHEN shape = 'cases'
                   THEN list_transform(from_json(v -> '$.cases', '["json"]'), lambda c: c -> '$.transactions')
                   ELSE [v] END AS cs)) c
  WHERE shape <> 'invalid'
),
elems AS (
  SELECT upload_id, case_no, e.seq, e.t FROM cases,
  LATERAL (SELECT generate_subscripts(ts, 1) - 1 AS seq, unnest(ts) AS t FROM (SELECT from_json(txs, '["json"]') AS ts)) e
),
typed AS (
  SELECT upload_id, case_no, seq::BIGINT AS seq,
    coalesce(json_type(t) = 'ARRAY' AND json_array_length(t) = 5, false) AS ok, t
  FROM elems
)"""

UPLOAD_VALIDATION_REPORT_SQL = "WITH" + _UPLOADS_SQL + """,
per_case AS (
  SELECT c.upload_id, c.case_no, json_array_length(c.txs) AS n,
    (SELECT count(*) FROM typed t WHERE t.upload_id = c.upload_id AND t.case_no = c.case_no AND NOT t.ok) AS bad
  FROM cases c
)
SELECT s.upload_id, s.shape,
  coalesce((SELECT count(*) FROM per_case p WHERE p.upload_id = s.upload_id), 0) AS cases,
  coalesce((SELECT sum(n) FROM per_case p WHERE p.upload_id = s.upload_id), 0)::BIGINT AS transactions,
  coalesce((SELECT sum(bad) FROM per_case p WHERE p.upload_id = s.upload_id), 0)::BIGINT AS bad_tuples,
  coalesce((SELECT count(*) FROM per_case p WHERE p.upload_id = s.upload_id AND bad > 0), 0) AS dropped_cases,
  coalesce((SELECT sum(n) FROM per_case p WHERE p.upload_id = s.upload_id AND bad = 0), 0)::BIGINT AS usable_transactions
FROM shaped s
"""

UNNEST_LEDGER_UPLOADS_SQL = "WITH" + _UPLOADS_SQL + """
SELECT upload_id, case_no::BIGINT AS case_no, seq, ok,
  CASE WHEN ok THEN t ->> '$[0]' END AS tx_id,
  CASE WHEN ok THEN t ->> '$[1]' END AS wallet_id,
  CASE WHEN ok THEN t ->> '$[2]' END AS timestamp,
  CASE WHEN ok THEN t ->> '$[3]' END AS direction,
  CASE WHEN ok THEN CASE
    WHEN json_type(t, '$[4]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (t ->> '$[4]')::DOUBLE
    WHEN json_type(t, '$[4]') = 'VARCHAR' THEN TRY_CAST(t ->> '$[4]' AS DOUBLE) END END AS amount
FROM typed
"""

WALLET_USD_FLOW_DAILY_SQL = _with_pairs(_VALUED_PAIRS_SQL + """,
f AS (
  SELECT wallet_out AS wallet_id, timestamp, 1 AS n_out, 0 AS n_in, value_usd AS usd_out, NULL::DOUBLE AS usd_in
  FROM valued
  UNION ALL
  SELECT wallet_in, timestamp, 0, 1, NULL::DOUBLE, value_usd FROM valued
)
SELECT wallet_id, try_strptime(left(timestamp, 10), '%Y-%m-%d')::DATE AS day,
  sum(n_out)::BIGINT AS transfers_out, sum(n_in)::BIGINT AS transfers_in,
  coalesce(sum(usd_out), 0) AS usd_out, coalesce(sum(usd_in), 0) AS usd_in
FROM f GROUP BY ALL
""")
