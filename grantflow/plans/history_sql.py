"""Reference SQL (DuckDB dialect) for histories, partner searches and title matching."""

from grantflow.plans import calls_sql as C
from grantflow.plans.participation_sql import CURATED_CTE

_RUN_DATE = "DATE '2027-01-04'"
_VERSIONED = "callId, topicId, topicTitle, closeDate, status"

# A version starts where the snapshot before lacks an equal row; it ends at the first later snapshot that lacks one.
TOPIC_VERSIONS_SQL = "WITH " + C.CALLS_CTE + f""",
snaps AS (SELECT DISTINCT snapshot_date, ccm2Id, {_VERSIONED} FROM topic_snapshots WHERE snapshot_date <> {_RUN_DATE}
          UNION SELECT {_RUN_DATE}, ccm2Id, {_VERSIONED} FROM calls),
dates AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS before,
                 lead(snapshot_date) OVER (ORDER BY snapshot_date) AS after FROM (SELECT DISTINCT snapshot_date FROM snaps)),
keyed AS (SELECT s.*, d.before, d.after, md5(to_json(struct_pack(a := ccm2Id, b := callId, c := topicId, d := topicTitle,
                                                               e := closeDate, f := status))) AS k
          FROM snaps s JOIN dates d USING (snapshot_date)),
starts AS (SELECT * FROM keyed a WHERE NOT EXISTS (SELECT 1 FROM keyed b WHERE b.k = a.k AND b.snapshot_date = a.before)),
ends AS (SELECT * FROM keyed a WHERE NOT EXISTS (SELECT 1 FROM keyed b WHERE b.k = a.k AND b.snapshot_date = a.after))
SELECT s.ccm2Id, s.snapshot_date AS valid_from,
       (SELECT arg_min(struct_pack(x := e.after), e.snapshot_date) FROM ends e
        WHERE e.k = s.k AND e.snapshot_date >= s.snapshot_date).x AS valid_to,
       {', '.join('s.' + c for c in _VERSIONED.split(', '))}
FROM starts s"""

# Every open topic is listed for every day.
OPEN_CALLS_BY_DAY_SQL = "WITH " + C.CALLS_CTE + """,
spans AS (SELECT p.parent AS clusterName2, callId, openDate AS first, COALESCE(s2Date, closeDate) AS last
          FROM calls c LEFT JOIN cluster_parents p ON p.code = c.clusterCode
          WHERE closeDate IS NOT NULL AND openDate <= COALESCE(s2Date, closeDate)),
days AS (SELECT clusterName2, CAST(unnest(generate_series(MIN(first), MAX(last), INTERVAL 1 DAY)) AS DATE) AS day
         FROM spans GROUP BY clusterName2)
SELECT d.clusterName2, d.day, COUNT(s.first) AS n_topics, COUNT(DISTINCT s.callId) AS n_calls,
       COUNT(*) FILTER (WHERE s.first = d.day) AS n_opening, COUNT(*) FILTER (WHERE s.last = d.day) AS n_closing
FROM days d LEFT JOIN spans s ON s.clusterName2 IS NOT DISTINCT FROM d.clusterName2 AND d.day BETWEEN s.first AND s.last
GROUP BY ALL"""

CALENDAR_LAYOUT_SQL = f"""
SELECT calendarYear, 'bar' AS element, lane AS position, openDate AS start_date, closeDate AS end_date, midpoint,
       s2Date AS marker_date, callId AS label, clusterCode AS axis_label, colour FROM ({C.CALENDAR_BARS_SQL})
UNION ALL BY NAME
SELECT calendarYear, 'band' AS element, position, band_start AS start_date, band_end AS end_date, label,
       CASE WHEN shaded THEN 'whitesmoke' ELSE 'white' END AS colour FROM ({C.CALENDAR_MONTH_BANDS_SQL})
UNION ALL BY NAME
SELECT calendarYear, 'boundary' AS element,
       CAST(row_number() OVER (PARTITION BY calendarYear ORDER BY boundary) - 1 AS INTEGER) AS position,
       boundary AS start_date, boundary AS end_date, 'black' AS colour FROM ({C.CALENDAR_YEAR_BOUNDARIES_SQL})"""

FUNDING_BY_LEVEL_SQL = "WITH " + CURATED_CTE + """,
starts AS (SELECT projectID, CAST(year(startDate) AS INTEGER) AS start_year FROM projs
           QUALIFY row_number() OVER (PARTITION BY projectID ORDER BY prog_rank, src_row) = 1)
SELECT GROUPING(frameworkProgramme) = 0 AS by_programme, GROUPING(country) = 0 AS by_country,
       GROUPING(start_year) = 0 AS by_year, frameworkProgramme, country, start_year, COUNT(*) AS n_rows,
       COUNT(DISTINCT o.projectID) AS n_projects, COUNT(DISTINCT organisationID) AS n_orgs,
       COUNT(*) FILTER (WHERE ecContribution > 0) AS funded_rows, COALESCE(SUM(ecContribution), 0) AS funding
FROM orgs o LEFT JOIN starts s ON s.projectID = o.projectID GROUP BY CUBE (frameworkProgramme, country, start_year)"""

_MEMBERS = "WITH " + CURATED_CTE + """,
ided AS (SELECT *, prog_rank * 10000000000 + src_row AS ord FROM orgs WHERE organisationID IS NOT NULL)"""

ORG_PARTNER_COUNTS_BY_PROGRAMME_SQL = _MEMBERS + """
SELECT a.frameworkProgramme, a.organisationID,
       COUNT(DISTINCT b.organisationID) FILTER (WHERE b.organisationID <> a.organisationID) AS n_partners,
       COUNT(DISTINCT a.projectID) AS n_projects,
       COUNT(DISTINCT b.country) FILTER (WHERE b.organisationID <> a.organisationID) AS n_countries
FROM (SELECT DISTINCT frameworkProgramme, organisationID, projectID FROM ided) a
JOIN (SELECT DISTINCT frameworkProgramme, organisationID, projectID, country FROM ided) b USING (frameworkProgramme, projectID)
GROUP BY ALL"""

POTENTIAL_PARTNERS_SQL = _MEMBERS + """,
m AS (SELECT DISTINCT organisationID AS o, projectID AS p FROM ided),
home AS (SELECT DISTINCT organisationID AS o FROM ided WHERE country = 'NZ'),
bridges AS (SELECT DISTINCT b.o FROM m a JOIN m b ON a.p = b.p WHERE a.o IN (FROM home) AND b.o NOT IN (FROM home)),
firsts AS (SELECT organisationID AS o, name, country FROM ided QUALIFY row_number() OVER (PARTITION BY organisationID ORDER BY ord) = 1)
SELECT a.o AS organisationID, f.name, f.country, COUNT(DISTINCT b.o) AS n_bridges, COUNT(DISTINCT a.p) AS n_projects
FROM m a JOIN m b ON a.p = b.p JOIN firsts f ON f.o = a.o
WHERE b.o IN (FROM bridges) AND a.o NOT IN (FROM home) AND a.o NOT IN (FROM bridges) GROUP BY ALL"""
