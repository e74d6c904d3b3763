"""Ingest rules on hand-built responses, and listing analytics checked against plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import duckdb
import pytest

from tickledger import schemas
from tickledger.operators import ingest, listings
from tickledger.plans import ingest as jobs
from tickledger.sources import price_store

FETCHED = dt.datetime(2026, 2, 1, 12, 0, 0)


def listing(**overrides):
    """A complete listing (made up for the test); keyword None deletes a key, ... keeps it null."""
    base = {
        "id": 1, "name": "Coin", "symbol": "CN", "slug": "coin", "market_rank": 1, "num_market_pairs": 3,
        "circulating_supply": 10.0, "total_supply": 20.0, "max_supply": 30.0,
        "last_updated": "2026-02-01T11:00:00.000Z", "date_added": "2020-01-01T00:00:00.000Z",
        "tags": ["pow"], "platform": None, "self_reported_circulating_supply": None,
        "self_reported_market_cap": None,
        "quote": {"USD": {"price": 2.0, "volume_24h": 5.0, "market_cap": 20.0,
                          "last_updated": "2026-02-01T11:59:00.000Z"}},
    }
    for key, value in overrides.items():
        if value is None:
            base.pop(key, None)
        else:
            base[key] = None if value is ... else value
    return base


def body(data, status=None) -> str:
    envelope = {"status": {"error_code": 0} if status is None else status}
    if data is not NotImplemented:
        envelope["data"] = data
    return json.dumps(envelope)


def responses(spark, bodies):
    rows = [(f"r{i}", FETCHED, "USD", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.QUOTE_RESPONSES)


def judged(spark, *listings_):
    decoded = ingest.decode(responses(spark, [body(list(listings_))]))
    return {r.pos: r.reason for r in ingest.judged_listings(decoded).collect()}


def test_extra_keys_and_missing_tags_load(spark):
    assert judged(spark, listing(extra=1), listing(tags=None)) == {0: None, 1: None}


def test_explicit_null_loads_but_missing_key_rejects(spark):
    reasons = judged(spark, listing(max_supply=...), listing(max_supply=None), listing())
    assert reasons == {0: None, 1: "max_supply", 2: None}


def test_quote_currency_is_exact(spark):
    only_eur = listing(quote={"EUR": {"price": 1.0, "volume_24h": 1.0, "market_cap": 1.0, "last_updated": "x"}})
    lower = listing(quote={"usd": {"price": 1.0, "volume_24h": 1.0, "market_cap": 1.0, "last_updated": "x"}})
    assert judged(spark, only_eur, lower) == {0: "USD", 1: "USD"}


def test_first_missing_key_is_reported(spark):
    no_slug_no_price = listing(slug=None, quote={"USD": {"volume_24h": 1.0, "market_cap": 1.0, "last_updated": "x"}})
    assert judged(spark, no_slug_no_price) == {0: "slug"}


def test_null_quote_and_unreadable_price_reject(spark):
    bad_price = listing(quote={"USD": {"price": "n/a", "volume_24h": 1.0, "market_cap": 1.0, "last_updated": "x"}})
    assert judged(spark, listing(quote=...), bad_price) == {0: "quote", 1: "price"}


def test_quote_time_and_fractional_supply_are_kept(spark):
    decoded = ingest.decode(responses(spark, [body([listing(circulating_supply=1.5)])]))
    row = ingest.normalize(ingest.judged_listings(decoded)).first()
    assert row.last_updated == "2026-02-01T11:59:00.000Z"
    assert row.circulating_supply == 1.5
    assert row.metadata.currency == "USD" and row.timestamp == FETCHED


@pytest.mark.parametrize("text,reason", [
    (body([listing()], status={"error_code": 429}), "bad_error_code"),
    (body([listing()], status={"error_code": "0"}), "bad_error_code"),
    ('{"status": {"error_code": 0}, "data": [', "malformed_json"),
    ("", "malformed_json"),
    ("<html><body>502</body></html>", "malformed_json"),
    ('{"data": []}', "no_status"),
    (body([listing()], status={}), "no_error_code"),
    (body(NotImplemented), "no_data"),
    (body("text"), "bad_data"),
    (body([]), None),
    (body(None), None),
])
def test_envelope_rules(spark, text, reason):
    got = ingest.validate(responses(spark, [text])).first()
    assert got.reason == reason and got.accepted == (reason is None)


def test_empty_data_is_accepted_and_loads_nothing(spark):
    report = ingest.load_report(ingest.decode(responses(spark, [body([]), body(None)]))).collect()
    assert [(r.outcome, r.listings, r.loaded, r.rejected) for r in report] == [("empty", 0, 0, 0)] * 2


def test_rerun_adds_no_rows(spark, sf0001, tmp_path):
    source = jobs.tables.quote_responses(spark, sf0001)
    store = str(tmp_path / "store")
    first = jobs.run_ingest(source, store, str(tmp_path / "reports")).count()
    jobs.run_ingest(source, store, str(tmp_path / "reports"))
    stored = price_store.read(spark, store)
    assert stored.count() == first > 0
    assert set(stored.columns) >= {"dt", "load_id", "response_id", "pos"}


def test_top_listings_ranks_nulls_last_and_keeps_rejected(spark):
    caps = [5.0, None, 7.0, 5.0]
    items = []
    for cap in caps:
        q = {"USD": {"price": 1.0, "volume_24h": 1.0, "market_cap": cap, "last_updated": "x"}}
        items.append(listing(quote=q, slug=None))
    ranked = ingest.top_listings(ingest.decode(responses(spark, [body(items)])), start=2, limit=2).collect()
    assert [(r.rank, r.pos) for r in ranked] == [(2, 0), (3, 3)]


def _accepted_listings(data_dir):
    con = duckdb.connect()
    rows = con.sql(f"SELECT response_id, fetched_at, body FROM '{data_dir}/quote_responses.parquet'").fetchall()
    out = []
    for rid, fetched, text in rows:
        try:
            doc = json.loads(text)
        except (ValueError, TypeError):
            continue
        status = doc.get("status") if isinstance(doc, dict) else None
        code = status.get("error_code") if isinstance(status, dict) else None
        if not isinstance(code, (int, float)) or isinstance(code, bool) or code != 0:
            continue
        if "data" not in doc or not isinstance(doc["data"], (list, type(None))):
            continue
        for pos, item in enumerate(doc["data"] or []):
            out.append((rid, fetched, pos, item))
    return out


def test_listing_analytics_match_plain_python(spark, sf001):
    accepted = _accepted_listings(sf001)
    decoded = ingest.decode(jobs.tables.quote_responses(spark, sf001))

    tags = defaultdict(set)
    for _, _, _, item in accepted:
        if isinstance(item, dict) and isinstance(item.get("id"), int) and isinstance(item.get("tags"), list):
            for t in item["tags"]:
                if isinstance(t, str):
                    tags[t].add(item["id"])
    got = {r.tag: r.assets for r in listings.assets_per_tag(decoded).collect()}
    assert got == {t: len(ids) for t, ids in tags.items()}

    ranks = defaultdict(list)
    for rid, fetched, pos, item in accepted:
        if isinstance(item, dict) and isinstance(item.get("id"), int) and isinstance(item.get("market_rank"), int):
            day = fetched.astimezone(dt.timezone.utc).date()
            ranks[(item["id"], day)].append((fetched, rid, -pos, item["market_rank"]))
    want = {k: (min(x[3] for x in v), max(x[3] for x in v), max(v)[3]) for k, v in ranks.items()}
    got = {(r.id, r.day): (r.best_rank, r.worst_rank, r.last_rank) for r in listings.rank_history(decoded).collect()}
    assert got == want


def test_feed_gaps_match_plain_python(spark, sf001):
    con = duckdb.connect()
    bodies = con.sql(f"SELECT fetched_at, body FROM '{sf001}/quote_responses.parquet'").fetchall()
    accepted_times = set()
    for fetched, text in bodies:
        try:
            doc = json.loads(text)
        except (ValueError, TypeError):
            continue
        status = doc.get("status") if isinstance(doc, dict) else None
        code = status.get("error_code") if isinstance(status, dict) else None
        if isinstance(code, int) and not isinstance(code, bool) and code == 0 and "data" in doc \
                and isinstance(doc["data"], (list, type(None))):
            accepted_times.add(fetched.astimezone(dt.timezone.utc).replace(tzinfo=None))
    times = sorted(accepted_times)
    want = {(a, b) for a, b in zip(times, times[1:]) if (b - a).total_seconds() > 1200}
    got = {(r.gap_start, r.gap_end) for r in listings.feed_gaps(ingest.decode(jobs.tables.quote_responses(spark, sf001))).collect()}
    assert got == want


def test_schema_drift_counts_missing_unexpected_and_retyped(spark):
    drift = listing(slug=None, max_supply="lots", extra_key=1)
    out = listings.schema_drift(ingest.decode(responses(spark, [body([drift, listing()])]))).collect()
    assert {(r.key, r.issue, r.listings) for r in out} == {
        ("slug", "missing", 1), ("max_supply", "retyped", 1), ("extra_key", "unexpected", 1)}


def test_implied_fx_rates_per_response(spark):
    quote = {"USD": {"price": 2.0, "volume_24h": 1.0, "market_cap": 1.0, "last_updated": "x"},
             "EUR": {"price": 1.0, "volume_24h": 1.0, "market_cap": 1.0, "last_updated": "x"}}
    quote_text = {"USD": {"price": "2"}, "EUR": {"price": 1.0}}
    out = listings.implied_fx_rates(ingest.decode(responses(spark, [body([listing(quote=quote),
                                                                          listing(quote=quote_text)])]))).collect()
    assert [(r.n, r.min_rate, r.max_rate) for r in out] == [(1, 0.5, 0.5)]
