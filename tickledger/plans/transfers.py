"""Transfer-matching jobs over the wallet ledger and ledger uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickledger.functions.ledger import same_time_text, spelling
from tickledger.operators import matching, recovery, transfers
from tickledger.operators.ordering import global_row_number
from tickledger.session import ensure_checkpoint_dir, output_path
from tickledger.sources import tables
from tickledger.sources.sinks import write_table


def _whole_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wallet ledger read as one ledger (case_id ignored)."""
    return tables.wallet_ledger(spark, data_dir)


def detect_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-pass transfer pairs over the whole ledger, written to a pairs table."""
    pairs = transfers.detect_transfers(_whole_ledger(spark, data_dir))
    return write_table(pairs, output_path(spark, "transfer_pairs", data_dir))


def detect_transfers_by_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-pass transfer pairs of every ledger (case_id) in one job, written to a pairs table."""
    pairs = transfers.detect_transfers(tables.wallet_ledger(spark, data_dir), by=["case_id"])
    return write_table(pairs, output_path(spark, "transfer_pairs_by_case", data_dir))


def detect_transfers_first_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of the documented first-occurrence rule per case."""
    return matching.first_occurrence(tables.wallet_ledger(spark, data_dir))


def transfer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (deposit, withdrawal) pair of the whole ledger that could be one transfer."""
    return transfers.transfer_candidates(_whole_ledger(spark, data_dir))


def transfer_first_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass 1 of the two-pass matcher over the whole ledger."""
    return transfers.first_pass(_whole_ledger(spark, data_dir))


def transfer_last_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass 2 of the two-pass matcher over the whole ledger."""
    return transfers.last_pass(_whole_ledger(spark, data_dir))


def ordered_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-pass pairs numbered in output order: pass-1 pairs by deposit seq, then pass-2 pairs."""
    pairs = transfers.two_pass_pairs(_whole_ledger(spark, data_dir))
    numbered = global_row_number(pairs, [F.col("match_pass"), F.col("seq_in")])
    return numbered.select(F.col("position").cast("bigint"), "tx_id_out", "tx_id_in",
                           F.col("match_pass").cast("int"), "seq_in")


def transfer_match_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matchable group, the most one-to-one pairs any matcher could find."""
    return matching.group_capacity(tables.wallet_ledger(spark, data_dir))


def maximum_transfer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """A maximum one-to-one matching per group and case."""
    return matching.maximum_matching(tables.wallet_ledger(spark, data_dir))


def transfer_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per case: pairs of the two-pass rule, the first-occurrence rule and the maximum."""
    ledger = tables.wallet_ledger(spark, data_dir)
    two = transfers.detect_transfers(ledger, by=["case_id"])
    # groups without both sides, most of a ledger, have no pairs and go no further
    unique = matching.matchable_unique_rows(ledger)
    first = matching.pairs_in_order(unique)
    cap = matching.capacity(matching.two_sided(unique)).groupBy("case_id").agg(F.sum("max_pairs").alias("max_pairs"))
    key = F.struct("tx_id_out", "tx_id_in")
    # a full outer join on (case, pair) tells which rule found each pair; nulls compare equal
    t = two.select("case_id", key.alias("pair"), F.lit(True).alias("in_two"))
    f = first.select("case_id", key.alias("pair"), F.lit(True).alias("in_first"))
    both = t.join(f, on=[t.case_id == f.case_id, t.pair.eqNullSafe(f.pair)], how="full").select(
        F.coalesce(t.case_id, f.case_id).alias("case_id"), "in_two", "in_first")
    per_case = both.groupBy("case_id").agg(
        F.count_if(F.col("in_two")).alias("two_pass"),
        F.count_if(F.col("in_first")).alias("first_occurrence"),
        F.count_if(F.col("in_two") & F.col("in_first").isNull()).alias("only_two_pass"),
        F.count_if(F.col("in_first") & F.col("in_two").isNull()).alias("only_first_occurrence"))
    cases = ledger.select("case_id").distinct()
    out = cases.join(per_case, "case_id", "left").join(cap, "case_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "case_id",
        F.coalesce("two_pass", zero).alias("two_pass"),
        F.coalesce("first_occurrence", zero).alias("first_occurrence"),
        F.coalesce("max_pairs", zero).cast("bigint").alias("max_pairs"),
        F.coalesce("only_two_pass", zero).alias("only_two_pass"),
        F.coalesce("only_first_occurrence", zero).alias("only_first_occurrence"))


def unmatched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposits and withdrawals the two-pass matcher left unpaired, with whether any partner existed."""
    ledger = tables.wallet_ledger(spark, data_dir)
    pairs = transfers.detect_transfers(ledger, by=["case_id"])
    sides = ledger.filter(F.col("direction").isin("in", "out"))
    used = (pairs.select("case_id", F.lit("in").alias("direction"), F.col("tx_id_in").alias("tx_id"))
            .unionByName(pairs.select("case_id", F.lit("out").alias("direction"), F.col("tx_id_out").alias("tx_id"))))
    u = used.alias("u")
    unmatched = sides.alias("s").join(
        u, on=[F.col("s.case_id") == F.col("u.case_id"), F.col("s.direction") == F.col("u.direction"),
               F.col("s.tx_id").eqNullSafe(F.col("u.tx_id"))], how="left_anti")
    has_partner = transfers.rows_with_candidate(ledger, by=["case_id"])
    flagged = unmatched.join(has_partner, on="seq", how="left")
    return flagged.select(
        "seq", "case_id", "tx_id", "wallet_id", "timestamp", "direction", "amount",
        F.when(F.col("has_candidate"), F.lit("not_chosen")).otherwise(F.lit("no_candidate")).alias("reason"))


def transfer_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many (time, amount) groups of the whole ledger have each (deposits, withdrawals) size."""
    rows = transfers.matchable_rows(_whole_ledger(spark, data_dir))
    groups = rows.groupBy("timestamp", "amount").agg(
        F.count_if(F.col("direction") == "in").alias("deposits"),
        F.count_if(F.col("direction") == "out").alias("withdrawals"))
    return groups.groupBy("deposits", "withdrawals").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum(F.col("deposits") * F.col("withdrawals")).cast("bigint").alias("candidates"))


def recover_missed_transfers(spark: SparkSession, data_dir: str, max_delay: int = 3600, max_fee: float = 0.01) -> DataFrame:
    """Likely transfers among rows the two-pass matcher left over, written to a table.

    A deposit may arrive up to ``max_delay`` seconds late and differ by ``max_fee`` of the withdrawal.
    """
    ensure_checkpoint_dir(spark)
    ledger = tables.wallet_ledger(spark, data_dir)
    rows = recovery.open_rows(ledger, transfers.detect_transfers(ledger, by=["case_id"])).checkpoint()
    found = recovery.recovered(rows, recovery.late_or_reduced(rows, max_delay, max_fee))
    return write_table(found, output_path(spark, "recovered_transfers", data_dir, str(max_delay), str(max_fee)))


def transfer_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per case and matching rule: pairs with times as written, with both time spellings equal, and those spelled apart."""
    ledger = tables.wallet_ledger(spark, data_dir)
    timed = lambda rows: rows.withColumns({"timestamp": same_time_text(F.col("timestamp")), "spelled": spelling(F.col("timestamp"))})
    # rows of one second and amount are brought together once; those that also spell it alike are found among them
    rows = transfers.matchable_rows(timed(ledger))
    alike = matching.two_sided(rows, marked=["spelled"]).withColumnsRenamed({"timestamp": "second", "spelled": "timestamp"})
    # the first-occurrence rule pairs rows whatever their ids are called, so these stay behind
    unique = matching.matchable_unique_rows(ledger)
    found = {
        "two_pass": (transfers.detect_transfers(alike, by=["case_id"], within=["second", "amount"]),
                     transfers.two_pass_pairs(rows, by=["case_id"], carried=(), marked=["spelled"])),
        "first_occurrence": (matching.pairs_in_order(unique.withColumn("tx_id", F.lit(""))),
                             matching.pairs_in_order(timed(unique).withColumn("tx_id", F.col("spelled"))).toDF("case_id", "spelled_out", "spelled_in")),
    }
    figures = lambda rows, rule, exact, normalized, respelled: rows.select(
        "case_id", F.lit(rule).alias("rule"), F.lit(exact).alias("exact"), F.lit(normalized).alias("normalized"), respelled.cast("int").alias("respelled"))
    counted = None
    for rule, (exact, normalized) in found.items():
        for part in (figures(exact, rule, 1, 0, F.lit(0)), figures(normalized, rule, 0, 1, F.col("spelled_out") != F.col("spelled_in")),
                     figures(ledger.select("case_id").distinct(), rule, 0, 0, F.lit(0))):
            counted = part if counted is None else counted.unionByName(part)
    return counted.groupBy("case_id", "rule").agg(*[F.sum(c).alias(f"{c}_pairs") for c in ("exact", "normalized", "respelled")])


# Reference SQL (DuckDB) for the two-pass matcher over the whole ledger, written
# the direct way: build all candidates, then the four ordered de-duplications.
DETECT_TRANSFERS_SQL = """
WITH cand AS (
  SELECT i.seq AS seq_in, o.seq AS seq_out, i.tx_id AS tx_id_in, o.tx_id AS tx_id_out
  FROM wallet_ledger i JOIN wallet_ledger o
    ON i.direction = 'in' AND o.direction = 'out'
   AND i.amount = o.amount AND i.timestamp = o.timestamp
  WHERE NOT isnan(i.amount)
    AND (i.wallet_id IS NULL OR o.wallet_id IS NULL OR i.wallet_id <> o.wallet_id)
),
f1 AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY tx_id_in ORDER BY seq_in, seq_out) = 1),
p1 AS (SELECT * FROM f1 QUALIFY row_number() OVER (PARTITION BY tx_id_out ORDER BY seq_in, seq_out) = 1),
l1 AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY tx_id_in ORDER BY seq_in DESC, seq_out DESC) = 1),
p2 AS (SELECT * FROM l1 QUALIFY row_number() OVER (PARTITION BY tx_id_out ORDER BY seq_in DESC, seq_out DESC) = 1)
SELECT tx_id_out, tx_id_in FROM p1
UNION ALL
SELECT tx_id_out, tx_id_in FROM p2
WHERE NOT EXISTS (SELECT 1 FROM p1 WHERE p1.tx_id_in IS NOT DISTINCT FROM p2.tx_id_in)
  AND NOT EXISTS (SELECT 1 FROM p1 WHERE p1.tx_id_out IS NOT DISTINCT FROM p2.tx_id_out)
"""

# The same per case_id.
DETECT_TRANSFERS_BY_CASE_SQL = """
WITH cand AS (
  SELECT i.case_id, i.seq AS seq_in, o.seq AS seq_out, i.tx_id AS tx_id_in, o.tx_id AS tx_id_out
  FROM wallet_ledger i JOIN wallet_ledger o
    ON i.case_id = o.case_id AND i.direction = 'in' AND o.direction = 'out'
   AND i.amount = o.amount AND i.timestamp = o.timestamp
  WHERE NOT isnan(i.amount)
    AND (i.wallet_id IS NULL OR o.wallet_id IS NULL OR i.wallet_id <> o.wallet_id)
),
f1 AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY case_id, tx_id_in ORDER BY seq_in, seq_out) = 1),
p1 AS (SELECT * FROM f1 QUALIFY row_number() OVER (PARTITION BY case_id, tx_id_out ORDER BY seq_in, seq_out) = 1),
l1 AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY case_id, tx_id_in ORDER BY seq_in DESC, seq_out DESC) = 1),
p2 AS (SELECT * FROM l1 QUALIFY row_number() OVER (PARTITION BY case_id, tx_id_out ORDER BY seq_in DESC, seq_out DESC) = 1)
SELECT case_id, tx_id_out, tx_id_in FROM p1
UNION ALL
SELECT case_id, tx_id_out, tx_id_in FROM p2
WHERE NOT EXISTS (SELECT 1 FROM p1 WHERE p1.case_id = p2.case_id AND p1.tx_id_in IS NOT DISTINCT FROM p2.tx_id_in)
  AND NOT EXISTS (SELECT 1 FROM p1 WHERE p1.case_id = p2.case_id AND p1.tx_id_out IS NOT DISTINCT FROM p2.tx_id_out)
"""

# Reference SQL (DuckDB) for the candidate-based steps and the matching statistics.
_CANDIDATES_SQL = """
cand AS (
  SELECT i.seq AS seq_in, o.seq AS seq_out, i.tx_id AS tx_id_in, o.tx_id AS tx_id_out,
    i.wallet_id AS wallet_id_in, o.wallet_id AS wallet_id_out, i.timestamp, i.amount
  FROM wallet_ledger i JOIN wallet_ledger o
    ON i.direction = 'in' AND o.direction = 'out'
   AND i.amount = o.amount AND i.timestamp = o.timestamp
  WHERE NOT isnan(i.amount)
    AND (i.wallet_id IS NULL OR o.wallet_id IS NULL OR i.wallet_id <> o.wallet_id)
)"""

TRANSFER_CANDIDATES_SQL = "WITH" + _CANDIDATES_SQL + "\nSELECT * FROM cand"

TRANSFER_FIRST_PASS_SQL = "WITH" + _CANDIDATES_SQL + """,
f1 AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY tx_id_in ORDER BY seq_in, seq_out) = 1)
SELECT seq_in, seq_out, tx_id_in, tx_id_out FROM f1
QUALIFY row_number() OVER (PARTITION BY tx_id_out ORDER BY seq_in, seq_out) = 1
"""

TRANSFER_LAST_PASS_SQL = "WITH" + _CANDIDATES_SQL + """,
l1 AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY tx_id_in ORDER BY seq_in DESC, seq_out DESC) = 1)
SELECT seq_in, seq_out, tx_id_in, tx_id_out FROM l1
QUALIFY row_number() OVER (PARTITION BY tx_id_out ORDER BY seq_in DESC, seq_out DESC) = 1
"""

ORDERED_TRANSFERS_SQL = """
WITH p1 AS (""" + TRANSFER_FIRST_PASS_SQL + """),
p2 AS (""" + TRANSFER_LAST_PASS_SQL + """),
kept AS (
  SELECT tx_id_out, tx_id_in, 1 AS match_pass, seq_in FROM p1
  UNION ALL
  SELECT tx_id_out, tx_id_in, 2 AS match_pass, seq_in FROM p2
  WHERE NOT EXISTS (SELECT 1 FROM p1 WHERE p1.tx_id_in IS NOT DISTINCT FROM p2.tx_id_in)
    AND NOT EXISTS (SELECT 1 FROM p1 WHERE p1.tx_id_out IS NOT DISTINCT FROM p2.tx_id_out)
)
SELECT row_number() OVER (ORDER BY match_pass, seq_in) AS position, tx_id_out, tx_id_in, match_pass, seq_in FROM kept
"""

_UNIQUE_ROWS_SQL = """
u AS (
  SELECT * FROM wallet_ledger WHERE tx_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY case_id, tx_id ORDER BY seq) = 1
),
m AS (
  SELECT *, coalesce(wallet_id, '#' || seq) AS wkey FROM u
  WHERE direction IN ('in', 'out') AND timestamp IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
)"""

TRANSFER_MATCH_CAPACITY_SQL = "WITH" + _UNIQUE_ROWS_SQL + """,
w AS (SELECT case_id, timestamp, amount, wkey, count(*) AS n,
        count(*) FILTER (WHERE direction = 'in') AS i, count(*) FILTER (WHERE direction = 'out') AS o
      FROM m GROUP BY ALL),
g AS (SELECT case_id, timestamp, amount, sum(i)::BIGINT AS deposits, sum(o)::BIGINT AS withdrawals,
        max(n) AS busiest_wallet_rows FROM w GROUP BY ALL)
SELECT *, least(deposits, withdrawals, deposits + withdrawals - busiest_wallet_rows) AS max_pairs
FROM g WHERE deposits > 0 AND withdrawals > 0
"""

TRANSFER_GROUP_SIZES_SQL = """
WITH g AS (
  SELECT timestamp, amount, count(*) FILTER (WHERE direction = 'in') AS deposits,
    count(*) FILTER (WHERE direction = 'out') AS withdrawals
  FROM wallet_ledger
  WHERE direction IN ('in', 'out') AND timestamp IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
  GROUP BY ALL
)
SELECT deposits, withdrawals, count(*) AS groups, sum(deposits * withdrawals)::BIGINT AS candidates FROM g GROUP BY ALL
"""

UNMATCHED_TRANSACTIONS_SQL = """
WITH pairs AS (""" + DETECT_TRANSFERS_BY_CASE_SQL + """),
used AS (
  SELECT case_id, 'in' AS direction, tx_id_in AS tx_id FROM pairs
  UNION ALL SELECT case_id, 'out', tx_id_out FROM pairs
),
cand_rows AS (
  SELECT DISTINCT r.seq FROM wallet_ledger r JOIN wallet_ledger x
    ON r.case_id = x.case_id AND r.timestamp = x.timestamp AND r.amount = x.amount
   AND ((r.direction = 'in' AND x.direction = 'out') OR (r.direction = 'out' AND x.direction = 'in'))
  WHERE NOT isnan(r.amount) AND (r.wallet_id IS NULL OR x.wallet_id IS NULL OR r.wallet_id <> x.wallet_id)
)
SELECT r.seq, r.case_id, r.tx_id, r.wallet_id, r.timestamp, r.direction, r.amount,
  CASE WHEN r.seq IN (SELECT seq FROM cand_rows) THEN 'not_chosen' ELSE 'no_candidate' END AS reason
FROM wallet_ledger r
WHERE r.direction IN ('in', 'out')
  AND NOT EXISTS (SELECT 1 FROM used u WHERE u.case_id = r.case_id AND u.direction = r.direction
                  AND u.tx_id IS NOT DISTINCT FROM r.tx_id)
"""
