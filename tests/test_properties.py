"""Laws of the reports on generated extract rows (values are made up by hypothesis)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from grantflow.operators import keep_first
from grantflow.plans.calls import new_calls
from grantflow.sources.extracts import combine_programmes, curated_projects

_MONEY = st.one_of(st.none(), st.sampled_from(["0", "12,5", "NaN", " 7.25 ", "-3", "1,234.50", ""]),
                   st.decimals(min_value=-1000, max_value=100000, places=2, allow_nan=False).map(str))

_ROW = st.tuples(st.integers(1, 8), st.sampled_from(["A", "B", "B ", None]), st.one_of(st.none(), st.integers(1, 6)),
                 st.sampled_from(["NZ", "UK", "nz", "FJ", "DE", None]), _MONEY,
                 st.sampled_from(["FP7", "H2020", "HORIZON"]))

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _tables(spark, rows):
    parts = spark.createDataFrame(
        [(p, a, o, f"org{o}", None, c, None, None, None, None, m, None, None, prog, i)
         for i, (p, a, o, c, m, prog) in enumerate(rows)],
        "projectID long, projectAcronym string, organisationID long, name string, shortName string, "
        "country string, activityType string, role string, SME boolean, order int, ecContribution string, "
        "netEcContribution string, totalCost string, programme string, src_row long")
    projects = spark.createDataFrame(
        [(p, "FP7", 10_000 + k, "ACR", f"title {p}", None, None) for k, p in enumerate([1, 2, 2, 3, 5])],
        "id long, programme string, src_row long, acronym string, title string, status string, "
        "fundingScheme string").select(
        "*", F.lit(None).cast("string").alias("subCall"), F.lit(None).cast("date").alias("startDate"),
        F.lit(None).cast("date").alias("endDate"), F.lit(None).cast("date").alias("ecSignatureDate"),
        F.lit(None).cast("string").alias("totalCost"), F.lit(None).cast("string").alias("ecMaxContribution"))
    countries = spark.createDataFrame([("NZ", "New Zealand"), ("GB", "United Kingdom"), ("FJ", "Fiji")],
                                      "code string, name string")
    return combine_programmes(parts), curated_projects(projects), countries


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 5)), st.integers(0, 50)), min_size=1, max_size=30))
def test_keep_first_is_idempotent(spark, rows):
    df = spark.createDataFrame([(k, o, i) for i, (k, o) in enumerate(rows)], "k long, o int, i long")
    once = keep_first(df, ["k"], ["o", "i"])
    twice = keep_first(once, ["k"], ["o", "i"])
    assert_same_rows(spark_rows(twice, ["k", "o", "i"]), spark_rows(once, ["k", "o", "i"]), "idempotent")


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(1, 9)), min_size=1, max_size=20))
def test_no_new_calls_against_itself(spark, ids):
    calls = spark.createDataFrame([(i,) for i in ids], "ccm2Id long")
    snap = calls.select(F.lit("2025-01-01").cast("date").alias("snapshot_date"), "ccm2Id")
    assert new_calls(calls, snap).count() == 0


def _clean_money_reference(text):
    import re
    from decimal import ROUND_HALF_UP, Decimal as Dec
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", t):
        return None
    value = Dec(t).quantize(Dec("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Dec(10) ** 18 else None


_AMOUNT_TEXT = st.one_of(
    st.none(),
    st.builds(lambda pad1, sign, whole, frac, pad2: f"{pad1}{sign}{whole}{frac}{pad2}",
              st.sampled_from(["", " ", "  "]), st.sampled_from(["", "-", "+"]),
              st.from_regex(r"[0-9]{1,20}", fullmatch=True),
              st.one_of(st.just(""), st.just("."), st.from_regex(r"\.[0-9]{1,6}", fullmatch=True)),
              st.sampled_from(["", " ", "\t"])),
    st.sampled_from(["NaN", "12,5", "1,234.50", "1e3", "", " ", "n/a", "Infinity", ".5", "5.", "--1", "0x10"]))


@SETTINGS
@given(st.lists(_AMOUNT_TEXT, min_size=1, max_size=40))
def test_clean_money_matches_decimal_reference(spark, texts):
    from grantflow.functions.money import clean_money
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", clean_money("t").alias("v")).collect()}
    assert got == {i: _clean_money_reference(t) for i, t in enumerate(texts)}


_CALL_ID = st.one_of(
    st.none(),
    st.builds(lambda parts: "-".join(parts),
              st.lists(st.one_of(st.sampled_from(["HORIZON", "CL5", "JU", "Clean", "ER", "D2", "01", "TWO"]),
                                 st.from_regex(r"[0-9]{1,7}", fullmatch=True)), min_size=1, max_size=6)))


def _call_parts_reference(call_id):
    import re
    if call_id is None:
        return (None, None, None)
    code = re.split(r"-[0-9]{4}", call_id, maxsplit=1)[0]
    year = re.search(r"[0-9]{4}", call_id)
    return (code, int(year.group(0)) if year else None, call_id[len(code) + 6:])


@SETTINGS
@given(st.lists(_CALL_ID, min_size=1, max_size=30),
       st.lists(st.one_of(st.none(), st.integers(-10**12, 4 * 10**12)), min_size=1, max_size=30))
def test_call_identifiers_and_dates_match_python(spark, ids, millis):
    import datetime as dt

    from grantflow.functions.calls import call_year, cluster_code, destination_code
    from grantflow.functions.dates import epoch_ms_to_date
    df = spark.createDataFrame([(i, c) for i, c in enumerate(ids)], "i int, c string")
    got = {r["i"]: (r["code"], r["year"], r["dest"]) for r in df.select(
        "i", cluster_code("c").alias("code"), call_year("c").alias("year"), destination_code("c").alias("dest")
    ).collect()}
    assert got == {i: _call_parts_reference(c) for i, c in enumerate(ids)}
    ms = spark.createDataFrame([(i, m) for i, m in enumerate(millis)], "i int, m long")
    days = {r["i"]: r["d"] for r in ms.select("i", epoch_ms_to_date("m").alias("d")).collect()}
    epoch = dt.datetime(1970, 1, 1)
    assert days == {i: (None if m is None else (epoch + dt.timedelta(milliseconds=m)).date())
                    for i, m in enumerate(millis)}


_KEYED = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 3)), st.one_of(st.none(), st.sampled_from("abcde")),
                            st.integers(-5, 5)), min_size=1, max_size=40)


@SETTINGS
@given(_KEYED)
def test_ordering_operators_match_python(spark, rows):
    from grantflow.operators import ordered_distinct, positions, top_per_group
    data = [(g, v, o, i) for i, (g, v, o) in enumerate(rows)]
    df = spark.createDataFrame(data, "g long, v string, o int, i long")

    def sort_key(r):  # o descending, then i ascending
        return (-r[2], r[3])

    want_pos, want_lists, want_top = {}, {}, set()
    for g in {r[0] for r in data}:
        group = sorted([r for r in data if r[0] == g], key=sort_key)
        for n, r in enumerate(group):
            want_pos[r[3]] = n
        firsts = {}
        for r in sorted([r for r in data if r[0] == g], key=lambda r: r[3]):
            firsts.setdefault(r[1], r[3])
        want_lists[g] = [v for v, _ in sorted(firsts.items(), key=lambda kv: kv[1])]
        want_top |= {(r[3], n + 1) for n, r in enumerate(group[:3])}

    order = [F.desc("o"), F.asc("i")]
    got_pos = {r["i"]: r["p"] for r in positions(df, ["g"], order, "p").collect()}
    got_lists = {r["g"]: r["vs"] for r in ordered_distinct(df, ["g"], "v", "i", "vs").collect()}
    got_top = {(r["i"], r["rank"]) for r in top_per_group(df, ["g"], order, 3).collect()}
    assert got_pos == want_pos and got_lists == want_lists and got_top == want_top


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(1, 12)), max_size=20),
       st.lists(st.integers(1, 12), max_size=20))
def test_new_removed_and_unchanged_partition_the_ids(spark, current, baseline):
    from grantflow.plans.calls import removed_calls
    calls = spark.createDataFrame([(i,) for i in current], "ccm2Id long")
    snaps = spark.createDataFrame([("2025-01-01", i, None, None, None, None) for i in baseline],
                                  "snapshot_date string, ccm2Id long, callId string, topicId string, "
                                  "topicTitle string, closeDate date").withColumn(
        "snapshot_date", F.col("snapshot_date").cast("date"))
    fresh = {r["ccm2Id"] for r in new_calls(calls, snaps).collect()}
    gone = [r["ccm2Id"] for r in removed_calls(calls, snaps).collect()]
    assert len(gone) == len(set(gone))
    unchanged = set(current) & set(baseline)
    if baseline:
        assert fresh | set(gone) | unchanged == set(current) | set(baseline)
        assert not (fresh & set(gone)) and not (fresh & unchanged) and not (set(gone) & unchanged)
    else:
        assert fresh == set() and gone == []
