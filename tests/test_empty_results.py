"""Stored tables from rows to no rows and back, and strict reading of damaged input.

All bodies, sheets and amounts here are made up for the tests.
"""

from __future__ import annotations

import io
import json
import zipfile

import pytest
from pyspark.sql import functions as F

from grantflow.functions.money import clean_money
from grantflow.plans.calls import topic_dates
from grantflow.plans.jobs import calls_update, read_calendar
from grantflow.session import checkpoint_root
from grantflow.sources.curated import curated_tables, curated_totals
from grantflow.sources.feed import PAGES_TABLE_SCHEMA, parse_pages, read_call_feed
from grantflow.sources.snapshots import read_snapshots
from grantflow.streaming.incremental import calls_feed_stream, read_calls_stream

from landed import data_dir


TOPIC_LINK = ('=HYPERLINK("https://ec.europa.eu/info/funding-tenders/opportunities/portal/screen/opportunities/topic-details/'
              'horizon-2", "HORIZON-2")')


def feed(spark, *topics, page_id=1):
    body = json.dumps({"fundingData": {"GrantTenderObj": [
        {"ccm2Id": i, "identifier": f"HORIZON-{i}", "callIdentifier": f"HORIZON-CL5-{year}-D1-01", "plannedOpeningDateLong": (year - 1970) * 31_557_600_000,
         "deadlineDatesLong": [(year - 1970) * 31_557_600_000 + 10_000_000_000],
         "programmeDivision": [{"abbreviation": "HORIZON.2.5", "description": "Climate"}]} for i, year in topics]}})
    return spark.createDataFrame([(page_id, None, "f.json", body)], PAGES_TABLE_SCHEMA)


def test_calls_update_from_rows_to_none_and_back(spark, tmp_path):
    store, out = str(tmp_path / "snapshots"), str(tmp_path / "out")

    def run(pages, date, **named):
        return sorted((r["ccm2Id"], r["is_new"]) for r in calls_update(spark, pages, store, out, date, **named).collect())

    def stored(date):
        return read_snapshots(spark, store).where(F.col("snapshot_date") == date).count()

    def years():
        return {r[0] for r in read_calendar(spark, f"{out}/calendars/call_calendar", "callId string, calendarYear int").select("calendarYear").collect()}

    assert run(feed(spark), "2024-01-01") == [] and stored("2024-01-01") == 0
    assert run(feed(spark, (1, 2024), (2, 2026)), "2024-01-02") == [(1, False), (2, False)]
    assert {2024, 2026} <= years()
    assert run(feed(spark, (2, 2026), (4, 2026)), "2024-01-03") == [(2, False), (4, True)]
    assert run(feed(spark, (2, 2026)), "2024-01-03") == [(2, False)]
    assert 2024 not in years() and stored("2024-01-02") == 2
    assert run(feed(spark), "2024-01-03") == [] and stored("2024-01-03") == 0 and years() == set()
    assert run(feed(spark, (2, 2026)), "2024-01-04", baseline_date="2024-01-02") == [(2, False)]
    # Without a baseline nothing is new, and so a run for new calls only writes nothing.
    assert run(feed(spark, (2, 2026)), "2024-01-04", baseline_date="2023-12-31") == [(2, False)]
    assert run(feed(spark, (3, 2026)), "2024-01-05", baseline_date="2023-12-31", new_only=True) == [] and stored("2024-01-05") == 0
    links = read_snapshots(spark, store).where("snapshot_date = date'2024-01-04'").select("topicId", "topicLink").first()
    assert links["topicLink"] == TOPIC_LINK
    assert {p.name for p in (tmp_path / "out" / "calendars" / "calendar_bars").glob("calendarYear=*")} == {"calendarYear=2026"}


def test_calls_stream_continues_after_a_batch_without_calls(spark, tmp_path):
    source, sink, checkpoint = (str(tmp_path / n) for n in ("in", "sink", "progress"))
    for pages, ids in ((feed(spark), []), (feed(spark, (1, 2024)), [1]), (feed(spark), [1]), (feed(spark, (1, 2024), (3, 2025)), [1, 3])):
        pages.write.mode("append").parquet(source)
        calls_feed_stream(spark, source, sink, checkpoint)
        assert sorted(r["ccm2Id"] for r in read_calls_stream(spark, sink).collect()) == ids


def test_reloaded_programme_without_rows(spark, tmp_path):
    orgs = spark.createDataFrame([("FP7", "NZ", 1, 1, 5), ("HORIZON", "NZ", 2, 1, 6)],
                                 "frameworkProgramme string, country string, projectID long, src_row long, ecContribution int")
    orgs = orgs.withColumn("ecContribution", F.col("ecContribution").cast("decimal(20,2)"))
    projects = orgs.select("frameworkProgramme", "projectID", "src_row")
    rows = []
    for kept in (orgs, orgs.where("frameworkProgramme != 'FP7'"), orgs):
        tables = curated_tables(spark, kept, projects, str(tmp_path / "curated"), reloaded=["FP7"])
        rows.append({r["frameworkProgramme"]: r["org_rows"] for r in curated_totals(*tables).collect()})
    assert rows == [{"FP7": 1, "HORIZON": 1}, {"FP7": 0, "HORIZON": 1}, {"FP7": 1, "HORIZON": 1}]


GOOD = '{"fundingData":{"GrantTenderObj":[{"ccm2Id":1}]}}'


@pytest.mark.parametrize(("body", "valid", "topics"), [
    (GOOD, True, 1), (f" \n{GOOD}\n", True, 1), ("", False, 0), ("  ", False, 0), (f"{GOOD} x", False, 0), (f"{GOOD}}}", False, 0),
    (GOOD + GOOD, False, 0), (f"{GOOD},{GOOD}", False, 0), (f"{GOOD}]}}", False, 0), ("[]", True, 0), ("null", True, 0), ("{}", True, 0),
    ("[1", False, 0), (GOOD[:-1], False, 0), (GOOD[:25], False, 0), ('{"fundingData":[]}', True, 0),
    (GOOD.replace('"', "'"), False, 0), (GOOD.replace("1", "NaN"), False, 0), (GOOD.replace("}]", ',"x":Infinity}]'), False, 0),
    ("[NaN]", False, 0), ("['a']", False, 0)])
def test_only_whole_documents_count(spark, body, valid, topics):
    pages = spark.createDataFrame([(1, None, "f", body)], PAGES_TABLE_SCHEMA)
    assert [r["parsable"] for r in parse_pages(pages).collect()] == [valid]
    assert read_call_feed(pages).count() == topics


def workbook(rows, end="</sheetData></worksheet>"):
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    cell = "<c t=\"inlineStr\"><is><t>{}</t><rPh><t>hint</t></rPh></is></c>"
    sheet = f'<worksheet xmlns="{main}"><sheetData>' + "".join(
        "<row>" + "".join(cell.format(v) for v in row) + "</row>" for row in rows) + end
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet r:id="a"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                                  '<Relationship Id="a" Target="s.xml"/></Relationships>')
        zf.writestr("xl/s.xml", sheet)
    return out.getvalue()


def test_amounts_and_missing_deadlines(spark):
    rows = spark.createDataFrame([("12\n",), ("12",), ("1.5",)], "m string").select(clean_money("m").alias("m")).collect()
    assert [None if r["m"] is None else str(r["m"]) for r in rows] == [None, "12.00", "1.50"]
    topics = read_call_feed(spark.createDataFrame([(1, None, "f", GOOD)], PAGES_TABLE_SCHEMA))
    assert topic_dates(topics).collect()[0]["n_deadlines"] == 0


def test_cluster_needs_a_shared_checkpoint_folder():
    class Context:
        master = "spark://made-up:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())
