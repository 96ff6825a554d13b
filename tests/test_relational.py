"""Generic operators and column functions on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from grantflow.functions.dates import (bar_duration, bar_midpoint, epoch_ms_to_date, format_date, parse_date,
                                       parse_stamp)
from grantflow.functions.money import clean_money, whole_number
from grantflow.operators import (anti_join_ids, calendar_order, distinct_labels, filter_calendar_year,
                                 filter_countries, flatten_positions, flatten_structs, funding_stats,
                                 project_columns, tag_programme, union_programmes, unnest_first_or_all)


def test_flatten_structs_and_positions(spark):
    df = spark.createDataFrame(
        [(1, {"abbreviation": "Open"}, [{"a": "x", "d": "X"}, {"a": "y", "d": "Y"}, {"a": "z", "d": "Z"}]),
         (2, None, [{"a": "w", "d": None}]),
         (3, {"abbreviation": None}, None)],
        "id int, status struct<abbreviation:string>, divs array<struct<a:string,d:string>>")
    flat = flatten_structs(df)
    assert flat.columns == ["id", "status.abbreviation", "divs"]
    pos = flatten_positions(df, "divs").orderBy("id").collect()
    assert [pos[0]["divs.a.0"], pos[0]["divs.d.1"], pos[1]["divs.a.1"], pos[2]["divs.a.0"]] == ["x", "Y", None, None]
    first = unnest_first_or_all(df, "divs", "div_").orderBy("id").collect()
    assert [r["div_a"] for r in first] == ["x", "w", None]
    every = unnest_first_or_all(df, "divs", "div_", mode="all")
    assert every.count() == 5 and every.where("id = 3").first()["div_pos"] is None


def test_filters_unions_and_projection(spark):
    orgs = spark.createDataFrame([("NZ", 1), ("nz", 2), ("UK", 3), (None, 4)], "country string, n int")
    assert sorted(r["n"] for r in filter_countries(orgs, ["NZ", "UK", "NZ"]).collect()) == [1, 3]
    codes = spark.createDataFrame([("NZ",), ("NZ",)], "code string")
    assert [r["n"] for r in filter_countries(orgs, codes).collect()] == [1]
    a = tag_programme(orgs, "FP7")
    b = tag_programme(orgs.select("n"), "H2020")
    u = union_programmes([a, b])
    assert u.count() == 8 and u.where("frameworkProgramme = 'H2020' AND country IS NOT NULL").count() == 0
    p = project_columns(u, {"n": "row", "frameworkProgramme": "programme"})
    assert p.columns == ["row", "programme"]


def test_anti_join_matches_null_keys(spark):
    cur = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    prev = spark.createDataFrame([(2,), (None,), (3,)], "k long")
    assert [r["k"] for r in anti_join_ids(cur, prev, "k").collect()] == [1]


def test_calendar_helpers(spark):
    calls = spark.createDataFrame(
        [("A-2024", 2024, dt.date(2025, 2, 1), "x"), ("B-2023", 2023, dt.date(2024, 3, 1), None),
         ("C-2022", 2022, None, "y"), (None, None, dt.date(2024, 1, 1), "y")],
        "callId string, callYear int, closeDate date, clusterName2 string")
    assert sorted(r["callId"] or "" for r in filter_calendar_year(calls, 2024).collect()) == ["", "A-2024", "B-2023"]
    assert [r["callId"] for r in calendar_order(calls).collect()] == ["B-2023", None, "C-2022", "A-2024"]


def test_funding_stats_and_labels(spark):
    df = spark.createDataFrame([("NZ", 1, "10.5", "FP7"), ("NZ", 1, "-3", "H2020"), ("NZ", 2, "0", None),
                                (None, 3, "5", "FP7")], "country string, projectID long, ec string, fp string")
    df = df.withColumn("ecContribution", clean_money("ec"))
    row = funding_stats(df, ["country"]).first()
    assert (row["country"], row["n_projects"], row["n_funded"], str(row["funding"])) == ("NZ", 2, 1, "7.50")
    assert df.agg(distinct_labels("fp")).first()[0] == "FP7, H2020"


def test_column_functions(spark):
    row = spark.createDataFrame([(1704067200000 - 3600000, " 1,234.50 ", " 12.345 ", "999.0", "2024-05-14",
                                  "2024-05-14 09:30:00 +0200")],
                                "ms long, m1 string, m2 string, w string, d string, s string").select(
        epoch_ms_to_date("ms").alias("day"), clean_money("m1").alias("m1"), clean_money("m2").alias("m2"),
        whole_number("w").alias("w"), format_date(parse_date("d"), "month").alias("label"),
        format_date(parse_date("d"), "compact").alias("compact"), parse_stamp("s").alias("stamp"),
        bar_duration(F.lit(dt.date(2024, 1, 1)), F.lit(dt.date(2024, 1, 4))).alias("days"),
        bar_midpoint(F.lit(dt.date(2024, 1, 1)), F.lit(dt.date(2024, 1, 4))).alias("mid")).first()
    assert row["day"] == dt.date(2023, 12, 31)
    assert row["m1"] is None and str(row["m2"]) == "12.35" and row["w"] == 999
    assert (row["label"], row["compact"]) == ("May-2024", "20240514")
    assert row["stamp"] == dt.datetime(2024, 5, 14, 7, 30)
    assert row["days"] == 3 and row["mid"] == dt.datetime(2024, 1, 2, 12, 0)


def test_feed_files_read_like_feed_pages(spark, scratch):
    import json
    import os

    from grantflow.plans.calls import calls_table
    from grantflow.sources.feed import pages_from_files, read_call_feed, unparsable_pages

    folder = os.path.join(scratch, "feed-files")
    os.makedirs(folder)
    ms = 1704067200000
    # Topic records made up for the test.
    topic = {"ccm2Id": 7, "identifier": "HORIZON-CL5-2024-D3-01-02", "title": "T", "callIdentifier":
             "HORIZON-CL5-2024-D3-01", "callTitle": "C", "plannedOpeningDateLong": ms, "publicationDateLong": ms,
             "deadlineDatesLong": [ms + 86400000 * 40], "programmeDivision": [
                 {"abbreviation": "HORIZON.2.5", "description": "Climate"},
                 {"abbreviation": "HORIZON.2.5.1", "description": "Energy"}],
             "topicActions": [{"abbreviation": "RIA"}], "status": {"abbreviation": "Open"},
             "sumbissionProcedure": {"abbreviation": "single-stage"}}
    other = dict(topic, ccm2Id=8, programmeDivision=[{"abbreviation": "HORIZON.1.2", "description": "X"}])
    with open(os.path.join(folder, "page-00000.json"), "w") as fh:
        json.dump({"fundingData": {"GrantTenderObj": [topic, other]}, "totalResults": 2}, fh, indent=2)
    with open(os.path.join(folder, "page-00001.json"), "w") as fh:
        json.dump({"fundingData": {"GrantTenderObj": [dict(topic, title="later copy")]}}, fh)
    # A deliberately truncated page, made up for the test.
    with open(os.path.join(folder, "page-00002.json"), "w") as fh:
        fh.write('{"fundingData": {"GrantTenderObj": [{"ccm2Id": 9')
    pages = pages_from_files(spark, folder)
    assert sorted((r["page_id"], r["feed_file"]) for r in pages.collect()) == [
        (0, "page-00000.json"), (1, "page-00001.json"), (2, "page-00002.json")]
    assert [r["page_id"] for r in unparsable_pages(pages).collect()] == [2]
    calls = calls_table(read_call_feed(pages)).collect()
    assert len(calls) == 1 and calls[0]["topicTitle"] == "T" and calls[0]["destination"] == "Energy"
    assert calls[0]["clusterCode"] == "HORIZON-CL5" and calls[0]["destCode"] == "D3-01"


def test_stamp_round_trip(spark):
    from grantflow.functions.dates import format_date, parse_stamp
    row = spark.createDataFrame([(dt.datetime(2024, 5, 14, 7, 30),)], "t timestamp").select(
        parse_stamp(format_date("t", "stamp")).alias("back"), format_date("t", "stamp").alias("text")).first()
    assert row["back"] == dt.datetime(2024, 5, 14, 7, 30) and row["text"] == "2024-05-14 07:30:00 +0000"


def test_shipped_package_has_every_module():
    import os
    import zipfile

    import grantflow
    from grantflow import session
    root = os.path.dirname(grantflow.__file__)
    modules = {os.path.relpath(os.path.join(d, f), os.path.dirname(root))
               for d, _, files in os.walk(root) for f in files if f.endswith(".py")}
    packages = {os.path.dirname(m) for m in modules}
    assert all(os.path.join(p, "__init__.py") in modules for p in packages)

    class _Context:
        applicationId = "test-app"
        added = []

        def addPyFile(self, path):
            self.added.append(path)

    class _Session:
        sparkContext = _Context()
        conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}

    session.ship_package(_Session())
    with zipfile.ZipFile(_Context.added[0]) as zf:
        assert set(zf.namelist()) == modules
