"""Reference SQL (DuckDB dialect) for the calls and calendar queries.

Feed pages are parsed with DuckDB's JSON functions into the same topic
columns the Spark reader produces; each constant then states one query.
"""

from grantflow import dimensions as D

_TOPIC_STRUCTURE = (
    '{"fundingData":{"GrantTenderObj":[{"ccm2Id":"BIGINT","identifier":"VARCHAR","title":"VARCHAR",'
    '"callIdentifier":"VARCHAR","callTitle":"VARCHAR","plannedOpeningDateLong":"BIGINT",'
    '"publicationDateLong":"BIGINT","deadlineDatesLong":["BIGINT"],'
    '"programmeDivision":[{"abbreviation":"VARCHAR","description":"VARCHAR"}],'
    '"topicActions":[{"abbreviation":"VARCHAR"}],"status":{"abbreviation":"VARCHAR"},'
    '"sumbissionProcedure":{"abbreviation":"VARCHAR"}}]}}')


def _values(mapping: dict[str, str], key: str, value: str) -> str:
    rows = ", ".join("('{}', '{}')".format(k.replace("'", "''"), v.replace("'", "''")) for k, v in mapping.items())
    return f"(VALUES {rows}) AS t({key}, {value})"


# Topic records of parsable pages, with the cluster dimension tables.
TOPICS_CTE = f"""
docs AS (SELECT page_id, json_transform(body, '{_TOPIC_STRUCTURE}') AS doc FROM call_feed_pages
         WHERE json_valid(body)),
raw AS (SELECT page_id, unnest(doc.fundingData.GrantTenderObj) AS t,
               generate_subscripts(doc.fundingData.GrantTenderObj, 1) - 1 AS pos FROM docs),
topics AS (
  SELECT page_id, CAST(pos AS INTEGER) AS pos, t.ccm2Id AS ccm2Id, t.identifier AS identifier, t.title AS title,
         t.callIdentifier AS callIdentifier, t.callTitle AS callTitle,
         t.plannedOpeningDateLong AS plannedOpeningDateLong, t.publicationDateLong AS publicationDateLong,
         t.deadlineDatesLong AS deadlineDatesLong,
         list_transform(t.programmeDivision, lambda d: d.abbreviation) AS division_abbrevs,
         list_transform(t.programmeDivision, lambda d: d.description) AS division_descs,
         list_transform(t.topicActions, lambda a: a.abbreviation) AS action_abbrevs,
         t.status.abbreviation AS status, t.sumbissionProcedure.abbreviation AS sumbissionProcedure
  FROM raw),
cluster_names AS (SELECT * FROM {_values(D.CLUSTER_NAMES, 'code', 'name')}),
cluster_parents AS (SELECT * FROM {_values(D.CLUSTER_PARENTS, 'code', 'parent')}),
cluster_colours AS (SELECT * FROM {_values(D.CLUSTER_COLOURS, 'name', 'colour')})"""

_UTC_DATE = "(DATE '1970-01-01' + CAST(floor({ms} / 86400000) AS INTEGER))"

CALLS_CTE = TOPICS_CTE + f""",
pillar AS (SELECT * FROM topics WHERE regexp_matches(division_abbrevs[1], '{D.PILLAR_PATTERN}')),
firsts AS (SELECT * FROM pillar QUALIFY row_number() OVER (PARTITION BY ccm2Id ORDER BY page_id, pos) = 1),
parts AS (SELECT *, string_split_regex(callIdentifier, '-[0-9]{{4}}')[1] AS clusterCode FROM firsts),
calls_o AS (
  SELECT p.ccm2Id,
         TRY_CAST(NULLIF(regexp_extract(p.callIdentifier, '[0-9]{{4}}', 0), '') AS INTEGER) AS callYear,
         p.clusterCode, n.name AS clusterName,
         CASE WHEN len(p.division_descs) >= 2 THEN
                CASE WHEN COALESCE(length(p.division_abbrevs[1]), 0) > COALESCE(length(p.division_abbrevs[2]), 0)
                     THEN p.division_descs[1] ELSE p.division_descs[2] END
              WHEN len(p.division_descs) = 1 THEN p.division_descs[1] END AS destination,
         substr(p.callIdentifier, length(p.clusterCode) + 7) AS destCode,
         {_UTC_DATE.format(ms='p.publicationDateLong')} AS pubDate,
         {_UTC_DATE.format(ms='p.plannedOpeningDateLong')} AS openDate,
         {_UTC_DATE.format(ms='p.deadlineDatesLong[1]')} AS closeDate,
         {_UTC_DATE.format(ms='p.deadlineDatesLong[2]')} AS s2Date,
         p.status, p.sumbissionProcedure AS process, p.action_abbrevs[1] AS actionType,
         p.callIdentifier AS callId, p.callTitle, p.identifier AS topicId, p.title AS topicTitle, p.page_id, p.pos
  FROM parts p LEFT JOIN cluster_names n ON n.code = p.clusterCode),
calls AS (SELECT * EXCLUDE (page_id, pos) FROM calls_o)"""

READ_CALL_FEED_SQL = "WITH " + TOPICS_CTE + "\nSELECT * FROM topics"

CALLS_TABLE_SQL = "WITH " + CALLS_CTE + "\nSELECT * FROM calls"

_BASE = """,
base AS (SELECT * FROM topic_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM topic_snapshots))"""

NEW_CALLS_SQL = "WITH " + CALLS_CTE + _BASE + """
SELECT c.* FROM calls c
WHERE EXISTS (SELECT 1 FROM base) AND NOT EXISTS (SELECT 1 FROM base b WHERE b.ccm2Id IS NOT DISTINCT FROM c.ccm2Id)"""

NEW_CALLS_COUNT_SQL = "WITH " + CALLS_CTE + _BASE + """,
fresh AS (SELECT c.* FROM calls c WHERE EXISTS (SELECT 1 FROM base)
          AND NOT EXISTS (SELECT 1 FROM base b WHERE b.ccm2Id IS NOT DISTINCT FROM c.ccm2Id))
SELECT (SELECT max(snapshot_date) FROM topic_snapshots) AS baseline_date, COUNT(*) AS n_new,
       COUNT(*) > 0 AS has_new FROM fresh"""

REMOVED_CALLS_SQL = "WITH " + CALLS_CTE + _BASE + """
SELECT DISTINCT b.ccm2Id, b.snapshot_date AS baseline_date, b.callId, b.topicId, b.topicTitle, b.closeDate
FROM base b WHERE NOT EXISTS (SELECT 1 FROM calls c WHERE c.ccm2Id IS NOT DISTINCT FROM b.ccm2Id)"""

LATEST_SNAPSHOT_SQL = """
SELECT * FROM topic_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM topic_snapshots)"""

FLATTEN_TOPICS_SQL = "WITH " + TOPICS_CTE + """
SELECT page_id, pos, ccm2Id, status AS status_abbreviation,
       sumbissionProcedure AS sumbissionProcedure_abbreviation,
       division_abbrevs[1] AS programmeDivision_abbreviation_0, division_descs[1] AS programmeDivision_description_0,
       division_abbrevs[2] AS programmeDivision_abbreviation_1, division_descs[2] AS programmeDivision_description_1
FROM topics"""

PILLAR_TOPICS_SQL = "WITH " + TOPICS_CTE + f"""
SELECT page_id, pos, ccm2Id, division_abbrevs[1] AS first_division FROM topics
WHERE regexp_matches(division_abbrevs[1], '{D.PILLAR_PATTERN}')"""

TOPIC_ACTIONS_SQL = "WITH " + TOPICS_CTE + """,
exploded AS (
  SELECT page_id, pos, ccm2Id, CAST(generate_subscripts(action_abbrevs, 1) - 1 AS INTEGER) AS action_pos,
         unnest(action_abbrevs) AS abbreviation FROM topics WHERE len(action_abbrevs) > 0)
SELECT * FROM exploded
UNION ALL
SELECT page_id, pos, ccm2Id, NULL, NULL FROM topics WHERE action_abbrevs IS NULL OR len(action_abbrevs) = 0"""

TOPIC_DATES_SQL = "WITH " + TOPICS_CTE + f"""
SELECT page_id, pos, ccm2Id, {_UTC_DATE.format(ms='publicationDateLong')} AS pubDate,
       {_UTC_DATE.format(ms='plannedOpeningDateLong')} AS openDate,
       {_UTC_DATE.format(ms='deadlineDatesLong[1]')} AS closeDate,
       {_UTC_DATE.format(ms='deadlineDatesLong[2]')} AS s2Date,
       CAST(COALESCE(len(deadlineDatesLong), 0) AS INTEGER) AS n_deadlines
FROM topics"""

CALL_IDENTIFIER_PARTS_SQL = "WITH " + TOPICS_CTE + """,
ids AS (SELECT DISTINCT callIdentifier AS callId FROM topics WHERE callIdentifier IS NOT NULL),
p AS (SELECT callId, string_split_regex(callId, '-[0-9]{4}')[1] AS clusterCode FROM ids)
SELECT callId, clusterCode, TRY_CAST(NULLIF(regexp_extract(callId, '[0-9]{4}', 0), '') AS INTEGER) AS callYear,
       substr(callId, length(clusterCode) + 7) AS destCode FROM p"""

TOPIC_DESTINATIONS_SQL = "WITH " + TOPICS_CTE + """
SELECT page_id, pos, ccm2Id,
       CASE WHEN len(division_descs) >= 2 THEN
              CASE WHEN COALESCE(length(division_abbrevs[1]), 0) > COALESCE(length(division_abbrevs[2]), 0)
                   THEN division_descs[1] ELSE division_descs[2] END
            WHEN len(division_descs) = 1 THEN division_descs[1] END AS destination
FROM topics"""

CLUSTER_ATTRIBUTES_SQL = "WITH " + TOPICS_CTE + """,
codes AS (SELECT DISTINCT string_split_regex(callIdentifier, '-[0-9]{4}')[1] AS clusterCode FROM topics
          WHERE callIdentifier IS NOT NULL)
SELECT c.clusterCode, n.name AS clusterName, p.parent AS clusterName2, COALESCE(k.colour, 'skyblue') AS colour
FROM codes c LEFT JOIN cluster_names n ON n.code = c.clusterCode
LEFT JOIN cluster_parents p ON p.code = c.clusterCode
LEFT JOIN cluster_colours k ON k.name = n.name"""

REPEATED_TOPICS_SQL = "WITH " + TOPICS_CTE + """
SELECT ccm2Id, COUNT(*) AS n_copies, COUNT(DISTINCT page_id) AS n_pages,
       arg_min(page_id, page_id * 1000000 + pos) AS first_page, arg_min(pos, page_id * 1000000 + pos) AS first_pos,
       (COUNT(DISTINCT title) = 1 AND COUNT(*) FILTER (WHERE title IS NULL) = 0) AS same_title
FROM topics WHERE ccm2Id IS NOT NULL GROUP BY ccm2Id HAVING COUNT(*) >= 2"""

CLUSTER_TOPIC_COUNTS_SQL = "WITH " + CALLS_CTE + """
SELECT clusterCode, callYear, MIN(clusterName) AS clusterName, COUNT(*) AS n_topics,
       COUNT(DISTINCT callId) AS n_calls, COUNT(*) FILTER (WHERE s2Date IS NOT NULL) AS n_two_stage,
       COUNT(*) FILTER (WHERE status = 'Open') AS n_open, MIN(openDate) AS first_open, MAX(closeDate) AS last_close
FROM calls GROUP BY clusterCode, callYear"""

NEW_CALLS_BY_CLUSTER_SQL = "WITH " + CALLS_CTE + _BASE + """,
fresh AS (SELECT c.* FROM calls c WHERE EXISTS (SELECT 1 FROM base)
          AND NOT EXISTS (SELECT 1 FROM base b WHERE b.ccm2Id IS NOT DISTINCT FROM c.ccm2Id))
SELECT clusterName, COUNT(*) AS n_new, COUNT(DISTINCT callId) AS n_calls, MIN(closeDate) AS earliest_close,
       list_sort(list_distinct(list(topicId))) AS topic_ids
FROM fresh GROUP BY clusterName"""

OPEN_CALLS_ON_DATE_SQL = "WITH " + CALLS_CTE + """
SELECT ccm2Id, callId, clusterCode, openDate, COALESCE(s2Date, closeDate) AS deadline,
       CAST(COALESCE(s2Date, closeDate) - DATE '2025-06-30' AS INTEGER) AS days_left
FROM calls WHERE openDate IS NOT NULL AND closeDate IS NOT NULL AND openDate <= DATE '2025-06-30'
  AND DATE '2025-06-30' <= COALESCE(s2Date, closeDate)"""

CALL_YEARS_SQL = "WITH " + CALLS_CTE + "\nSELECT DISTINCT callYear FROM calls WHERE callYear IS NOT NULL"

_CALENDAR_CTE = CALLS_CTE + """,
years AS (SELECT DISTINCT callYear AS y FROM calls WHERE callYear IS NOT NULL),
per_call AS (SELECT * FROM calls_o QUALIFY row_number() OVER (PARTITION BY callId ORDER BY page_id, pos) = 1),
placed AS (
  SELECT DISTINCT y.y AS calendarYear, c.callId, c.ccm2Id, c.callYear, c.clusterCode, c.clusterName,
         c.openDate, c.closeDate, c.s2Date
  FROM per_call c JOIN years y ON y.y = c.callYear OR y.y = year(c.closeDate)),
calendar AS (SELECT pl.*, p.parent AS clusterName2 FROM placed pl
             LEFT JOIN cluster_parents p ON p.code = pl.clusterCode),
extent AS (SELECT calendarYear, MIN(openDate) AS first_open, MAX(closeDate) AS last_close FROM calendar
           GROUP BY calendarYear)"""

ASSIGN_CALENDAR_YEARS_SQL = "WITH " + _CALENDAR_CTE + "\nSELECT callId, calendarYear FROM calendar"

CALL_CALENDAR_SQL = "WITH " + _CALENDAR_CTE + """
SELECT calendarYear, callId, ccm2Id, callYear, clusterCode, clusterName, clusterName2, openDate, closeDate, s2Date
FROM calendar"""

CALENDAR_EXTENT_SQL = "WITH " + _CALENDAR_CTE + "\nSELECT * FROM extent"

CALENDAR_BARS_SQL = "WITH " + _CALENDAR_CTE + """
SELECT calendarYear,
       CAST(row_number() OVER (PARTITION BY calendarYear
            ORDER BY clusterName2 DESC NULLS FIRST, callId DESC NULLS FIRST) - 1 AS INTEGER) AS lane,
       callId, clusterCode, COALESCE(k.colour, 'skyblue') AS colour, openDate, closeDate, s2Date,
       CAST(closeDate - openDate AS INTEGER) AS duration_days,
       CAST(openDate AS TIMESTAMP) + to_hours(12 * (closeDate - openDate)) AS midpoint,
       s2Date IS NOT NULL AS has_s2
FROM calendar LEFT JOIN cluster_colours k ON k.name = calendar.clusterName"""

CALENDAR_MONTH_BANDS_SQL = "WITH " + _CALENDAR_CTE + """,
months AS (
  SELECT calendarYear, CAST(m AS DATE) AS band_start FROM extent,
         generate_series(date_trunc('month', first_open), CAST(last_close AS TIMESTAMP), INTERVAL 1 MONTH) AS g(m)
  WHERE first_open IS NOT NULL AND last_close IS NOT NULL AND first_open <= last_close)
SELECT calendarYear, band_start,
       CAST(row_number() OVER (PARTITION BY calendarYear ORDER BY band_start) - 1 AS INTEGER) AS position,
       CAST(band_start + INTERVAL 1 MONTH AS DATE) AS band_end,
       (row_number() OVER (PARTITION BY calendarYear ORDER BY band_start) - 1) % 2 = 0 AS shaded,
       strftime(band_start, '%b-%Y') AS label
FROM months m JOIN extent e USING (calendarYear) WHERE band_start >= e.first_open"""

CALENDAR_YEAR_BOUNDARIES_SQL = "WITH " + _CALENDAR_CTE + """
SELECT calendarYear, make_date(CAST(y AS INTEGER), 1, 1) AS boundary
FROM extent, generate_series(year(first_open), year(last_close)) AS g(y)
WHERE first_open IS NOT NULL AND last_close IS NOT NULL
  AND make_date(CAST(y AS INTEGER), 1, 1) BETWEEN first_open AND last_close"""

DEADLINES_BY_MONTH_SQL = "WITH " + _CALENDAR_CTE + """,
topic_counts AS (SELECT callId, COUNT(*) AS n FROM calls GROUP BY callId),
pc AS (SELECT c.callId, p.parent AS clusterName2, CAST(date_trunc('month', c.closeDate) AS DATE) AS month, c.s2Date
       FROM per_call c LEFT JOIN cluster_parents p ON p.code = c.clusterCode WHERE c.closeDate IS NOT NULL)
SELECT pc.clusterName2, pc.month, COUNT(*) AS n_calls, COUNT(*) FILTER (WHERE pc.s2Date IS NOT NULL) AS n_two_stage,
       COALESCE(SUM(t.n), 0) AS n_topics
FROM pc LEFT JOIN topic_counts t ON t.callId IS NOT DISTINCT FROM pc.callId
GROUP BY pc.clusterName2, pc.month"""

SNAPSHOT_HISTORY_SQL = """
WITH ids AS (SELECT DISTINCT snapshot_date, ccm2Id FROM topic_snapshots),
dates AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev FROM
          (SELECT DISTINCT snapshot_date FROM topic_snapshots))
SELECT d.snapshot_date,
       (SELECT COUNT(*) FROM ids i WHERE i.snapshot_date = d.snapshot_date) AS n_topics,
       (SELECT COUNT(*) FROM ids i WHERE i.snapshot_date = d.snapshot_date AND NOT EXISTS (
          SELECT 1 FROM ids j WHERE j.snapshot_date = d.prev AND j.ccm2Id IS NOT DISTINCT FROM i.ccm2Id)) AS n_added,
       (SELECT COUNT(*) FROM ids j WHERE j.snapshot_date = d.prev AND NOT EXISTS (
          SELECT 1 FROM ids i WHERE i.snapshot_date = d.snapshot_date AND j.ccm2Id IS NOT DISTINCT FROM i.ccm2Id))
         AS n_removed
FROM dates d"""

TOPIC_FIRST_SEEN_SQL = """
WITH ids AS (SELECT DISTINCT snapshot_date, ccm2Id FROM topic_snapshots WHERE ccm2Id IS NOT NULL),
dates AS (SELECT DISTINCT snapshot_date FROM topic_snapshots),
per AS (SELECT ccm2Id, MIN(snapshot_date) AS first_seen, MAX(snapshot_date) AS last_seen,
               COUNT(*) AS n_snapshots FROM ids GROUP BY ccm2Id)
SELECT p.*, (SELECT COUNT(*) FROM dates d WHERE d.snapshot_date BETWEEN p.first_seen AND p.last_seen)
            > p.n_snapshots AS returned
FROM per p"""

TOPIC_LINKS_SQL = "WITH " + CALLS_CTE + f"""
SELECT ccm2Id, topicId,
       concat('=HYPERLINK("{D.TOPIC_URL}', lower(topicId), '", "', topicId, '")') AS topicLink
FROM calls"""

TOPIC_QUARANTINE_SQL = "WITH " + TOPICS_CTE + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY ccm2Id ORDER BY page_id, pos) AS rn FROM topics),
checks AS (
  SELECT page_id, pos, ccm2Id, unnest([
    CASE WHEN ccm2Id IS NULL THEN 'no_ccm2id' END,
    CASE WHEN COALESCE(len(division_abbrevs), 0) = 0 THEN 'no_division' END,
    CASE WHEN COALESCE(len(deadlineDatesLong), 0) = 0 THEN 'no_deadline' END,
    CASE WHEN callIdentifier IS NULL OR NOT regexp_matches(callIdentifier, '[0-9]{4}') THEN 'no_year' END,
    CASE WHEN COALESCE(len(action_abbrevs), 0) = 0 THEN 'no_action' END,
    CASE WHEN COALESCE(len(action_abbrevs), 0) > 1 THEN 'many_actions' END,
    CASE WHEN rn > 1 THEN 'repeated_id' END]) AS reason
  FROM ranked)
SELECT page_id, CAST(NULL AS INTEGER) AS pos, CAST(NULL AS BIGINT) AS ccm2Id, 'unparsable_page' AS reason
FROM call_feed_pages WHERE NOT json_valid(body)
UNION ALL
SELECT page_id, pos, ccm2Id, reason FROM checks WHERE reason IS NOT NULL"""

CALLS_WITH_FUNDED_PROJECTS_SQL = "WITH " + CALLS_CTE + r""",
per_call AS (SELECT callId, clusterCode, callYear FROM calls_o WHERE callId IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY callId ORDER BY page_id, pos) = 1),
project_rows AS (SELECT id AS projectID, subCall, src_row,
                 CASE programme WHEN 'FP7' THEN 1 WHEN 'H2020' THEN 2 WHEN 'HORIZON' THEN 3 ELSE 4 END AS prog_rank,
                 CASE WHEN regexp_full_match(trim(ecMaxContribution), '[+-]?[0-9]+(\.[0-9]*)?')
                      THEN CAST(trim(ecMaxContribution) AS DECIMAL(20,2)) END AS ecMax FROM projects),
first_rows AS (SELECT projectID, ecMax FROM project_rows
           QUALIFY row_number() OVER (PARTITION BY projectID ORDER BY prog_rank, src_row) = 1),
matches AS (SELECT DISTINCT subCall, projectID FROM project_rows WHERE subCall IS NOT NULL),
agg AS (SELECT m.subCall, COUNT(DISTINCT m.projectID) AS n, COALESCE(SUM(f.ecMax), 0) AS s
        FROM matches m JOIN first_rows f ON f.projectID = m.projectID GROUP BY m.subCall)
SELECT c.callId, c.clusterCode, c.callYear, COALESCE(a.n, 0) AS n_projects, COALESCE(a.s, 0) AS ec_max
FROM per_call c LEFT JOIN agg a ON a.subCall = c.callId"""

# Stored rows of today's snapshot for run date 2027-01-04.
WRITE_SNAPSHOT_SQL = "WITH " + CALLS_CTE + """
SELECT DATE '2027-01-04' AS snapshot_date, ccm2Id, callId, topicId, topicTitle, closeDate, status FROM calls"""

# Rows of the calls job for run date 2027-01-04, flagged against the latest earlier snapshot.
CALLS_UPDATE_SQL = "WITH " + CALLS_CTE + """,
base AS (SELECT ccm2Id FROM topic_snapshots WHERE snapshot_date = (
           SELECT max(snapshot_date) FROM topic_snapshots WHERE snapshot_date <> DATE '2027-01-04'))
SELECT DATE '2027-01-04' AS snapshot_date,
       NOT EXISTS (SELECT 1 FROM base b WHERE b.ccm2Id IS NOT DISTINCT FROM c.ccm2Id) AS is_new, c.*
FROM calls c"""

# The incremental calls table ends equal to the batch calls table.
CALLS_FEED_STREAM_SQL = CALLS_TABLE_SQL
