"""Feed publication times, the load ledger and the staleness decision."""

from __future__ import annotations

import datetime as dt

import pytest

from grantflow.plans.loads import stale_datasets
from grantflow.sources.ledger import latest_loads
from grantflow.sources.rss import feed_published_at

UTC = dt.timezone.utc


def _rss(*dates: str) -> str:
    items = "".join(f"<item><title>t</title><pubDate>{d}</pubDate></item>" for d in dates)
    return f'<?xml version="1.0"?><rss version="2.0"><channel><title>x</title>{items}</channel></rss>'


def _ts(*args) -> dt.datetime:
    return dt.datetime(*args)


def test_feed_published_at_uses_last_item(spark):
    # Feeds made up for the test; feed 3 is deliberately truncated XML.
    feeds = spark.createDataFrame([
        (1, "FP7", _ts(2024, 1, 2), _rss("Tue, 14 May 2024 09:30:00 +0200", "Wed, 01 Nov 2023 13:35:57 +0100")),
        (2, "H2020", _ts(2024, 1, 3), _rss()),
        (3, "HORIZON", _ts(2024, 1, 4), "<rss><channel><item><pubDate>Tue, 14"),
        (4, "HORIZON", _ts(2024, 1, 5), _rss("Mon, 2 Dec 2024 23:30:00 -0100")),
    ], "feed_id long, dataset string, fetched_at timestamp, xml string")
    out = {r["feed_id"]: r for r in feed_published_at(feeds).collect()}
    assert out[1]["n_items"] == 2 and out[1]["published_at"] == _ts(2023, 11, 1, 12, 35, 57)
    assert out[2]["n_items"] == 0 and out[2]["published_at"] is None and out[2]["well_formed"]
    assert out[3]["well_formed"] is False and out[3]["n_items"] is None and out[3]["published_at"] is None
    assert out[4]["published_at"] == _ts(2024, 12, 3, 0, 30, 0)


def test_latest_loads_ties_and_nulls(spark):
    ledger = spark.createDataFrame([
        ("FP7", _ts(2024, 1, 1), _ts(2024, 2, 1)),
        ("FP7", None, _ts(2024, 3, 1)),
        ("FP7", _ts(2024, 2, 1), _ts(2024, 3, 1)),
        ("H2020", None, _ts(2024, 3, 1)),
        ("H2020", None, _ts(2024, 3, 1)),
    ], "dataset string, published_at timestamp, loaded_at timestamp")
    out = {r["dataset"]: r for r in latest_loads(ledger).collect()}
    assert out["FP7"]["stored_at"] == _ts(2024, 2, 1) and out["FP7"]["n_loads"] == 3
    assert out["H2020"]["stored_at"] is None and out["H2020"]["n_loads"] == 2


def test_stale_datasets(spark):
    feeds = spark.createDataFrame([
        (1, "FP7", _ts(2024, 1, 1), _rss("Tue, 14 May 2024 09:30:00 +0000")),
        (2, "FP7", _ts(2024, 1, 1), _rss("Tue, 14 May 2024 09:30:00 +0000")),
        (3, "H2020", _ts(2024, 1, 1), _rss("Tue, 14 May 2024 09:30:00 +0000")),
    ], "feed_id long, dataset string, fetched_at timestamp, xml string")
    ledger = spark.createDataFrame([
        ("FP7", _ts(2024, 5, 14, 9, 30), _ts(2024, 6, 1)),
        ("H2020", _ts(2024, 5, 1), _ts(2024, 6, 1)),
    ], "dataset string, published_at timestamp, loaded_at timestamp")
    out = {r["dataset"]: r["stale"] for r in stale_datasets(spark, feeds, ledger).collect()}
    assert out == {"FP7": False, "H2020": True, "HORIZON": True}
    forced = {r["dataset"]: r["stale"] for r in stale_datasets(spark, feeds, ledger, force=True).collect()}
    assert all(forced.values())


def test_stale_datasets_on_landed_tables(spark):
    from landed import data_dir
    from grantflow.plans.loads import stale_datasets_at
    rows = stale_datasets_at(spark, data_dir("sf0.01")).collect()
    assert sorted(r["dataset"] for r in rows) == ["FP7", "H2020", "HORIZON"]


def _brute_feed(xml: str):
    import email.utils
    from xml.etree import ElementTree as ET
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return (None, None, False)
    items = root.findall("./channel/item")
    if not items:
        return (0, None, True)
    text = items[-1].findtext("pubDate")
    when = email.utils.parsedate_to_datetime(text).astimezone(UTC).replace(tzinfo=None) if text else None
    return (len(items), when, True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_published_at_matches_python_parser(spark, folder):
    from landed import data_dir
    from grantflow.sources.tables import read_table
    feeds = read_table(spark, data_dir(folder), "dataset_feeds")
    got = {r["feed_id"]: (r["n_items"], r["published_at"], r["well_formed"])
           for r in feed_published_at(feeds).collect()}
    want = {r["feed_id"]: _brute_feed(r["xml"]) for r in feeds.select("feed_id", "xml").collect()}
    assert got == want
