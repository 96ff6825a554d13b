"""Reference SQL (DuckDB dialect) for data-quality checks and analyses."""

from grantflow.plans.participation_sql import CURATED_CTE, SELECTED_CODES_SQL, SELECTED_ROWS_CTE

_W = "WITH " + CURATED_CTE

ORPHAN_PARTICIPATIONS_SQL = _W + """
SELECT projectID, COUNT(*) AS n_rows, list_sort(list_distinct(list(frameworkProgramme))) AS programmes,
       COALESCE(SUM(ecContribution), 0) AS funding
FROM orgs o WHERE NOT EXISTS (SELECT 1 FROM projs p WHERE p.projectID = o.projectID) GROUP BY projectID"""

REPEATED_PROJECT_IDS_SQL = """
SELECT id AS projectID, COUNT(*) AS n_rows, COUNT(DISTINCT title) AS n_titles, MIN(src_row) AS first_src_row,
       MAX(src_row) AS last_src_row, list_sort(list_distinct(list(programme))) AS programmes
FROM projects GROUP BY id HAVING COUNT(*) >= 2"""

_AMOUNT = r"'[+-]?[0-9]+(\.[0-9]*)?'"
_FAIL = ("SELECT DISTINCT '{src}' AS source, src_row, '{col}' AS \"column\", CAST({col} AS VARCHAR) AS raw "
         "FROM {src} WHERE {col} IS NOT NULL AND trim({col}) <> '' AND NOT (regexp_full_match(trim({col}), "
         + _AMOUNT + ") AND TRY_CAST(trim({col}) AS DECIMAL(20,2)) IS NOT NULL)")

MONEY_PARSE_FAILURES_SQL = "\nUNION\n".join(
    [_FAIL.format(src="participations", col=c) for c in ("ecContribution", "netEcContribution", "totalCost")]
    + [_FAIL.format(src="projects", col=c) for c in ("totalCost", "ecMaxContribution")])

ORG_NAME_VARIANTS_SQL = _W + """,
ided AS (SELECT *, prog_rank * 10000000000 + src_row AS ord FROM orgs WHERE organisationID IS NOT NULL),
per AS (SELECT organisationID, first(name ORDER BY ord) AS chosen, COUNT(*) AS n_rows,
               COUNT(DISTINCT name) AS n_names FROM ided GROUP BY organisationID),
nm AS (SELECT organisationID, name, MIN(ord) AS seen FROM ided WHERE name IS NOT NULL GROUP BY ALL),
nl AS (SELECT organisationID, list(name ORDER BY seen) AS names FROM nm GROUP BY organisationID)
SELECT p.organisationID, nl.names, p.chosen, p.n_rows FROM per p JOIN nl USING (organisationID)
WHERE p.n_names >= 2"""

REPEATED_PARTICIPATION_ROWS_SQL = """
SELECT src_row, projectID, organisationID, COUNT(*) AS n_copies FROM participations
GROUP BY ALL HAVING COUNT(*) >= 2"""

ACRONYM_COLLISIONS_SQL = _W + """
SELECT acronym, COUNT(DISTINCT projectID) AS n_projects, list_sort(list_distinct(list(projectID))) AS project_ids,
       list_sort(list_distinct(list(frameworkProgramme))) AS programmes
FROM projs WHERE acronym IS NOT NULL GROUP BY acronym HAVING COUNT(DISTINCT projectID) >= 2"""

PROGRAMME_OVERVIEW_SQL = _W + """,
pp AS (SELECT frameworkProgramme, COUNT(*) AS n FROM projs GROUP BY 1)
SELECT o.frameworkProgramme, COUNT(*) AS n_rows, COUNT(DISTINCT projectID) AS n_projects,
       COUNT(DISTINCT organisationID) AS n_orgs, COUNT(*) FILTER (WHERE organisationID IS NULL) AS n_unidentified,
       COUNT(*) FILTER (WHERE country IS NULL) AS n_no_country, SUM(ecContribution) AS funding,
       COUNT(*) FILTER (WHERE ecContribution > 0) AS funded_rows, COALESCE(MIN(pp.n), 0) AS n_project_rows
FROM orgs o LEFT JOIN pp ON pp.frameworkProgramme IS NOT DISTINCT FROM o.frameworkProgramme
GROUP BY o.frameworkProgramme"""

COORDINATOR_COUNTRIES_SQL = _W + """
SELECT frameworkProgramme, country, COUNT(DISTINCT projectID) AS n_coordinated,
       COALESCE(SUM(ecContribution), 0) AS coordinator_funding
FROM orgs WHERE role = 'coordinator' AND country IS NOT NULL GROUP BY ALL"""

SME_PARTICIPATION_SQL = _W + """
SELECT frameworkProgramme, country, COUNT(*) FILTER (WHERE SME) AS sme_rows,
       COUNT(*) FILTER (WHERE NOT SME) AS other_rows, COUNT(*) FILTER (WHERE SME IS NULL) AS unknown_rows,
       COALESCE(SUM(ecContribution) FILTER (WHERE SME), 0) AS sme_funding,
       COALESCE(SUM(ecContribution), 0) AS total_funding
FROM orgs WHERE country IS NOT NULL GROUP BY ALL"""

ORG_PROGRAMME_CONTINUITY_SQL = _W + """,
per AS (SELECT organisationID, first(country ORDER BY prog_rank, src_row) AS country,
               string_agg(DISTINCT frameworkProgramme, '+' ORDER BY frameworkProgramme) AS programmes,
               SUM(ecContribution) AS f
        FROM orgs WHERE organisationID IS NOT NULL GROUP BY organisationID)
SELECT country, programmes, COUNT(*) AS n_orgs, SUM(f) AS funding FROM per GROUP BY ALL"""

TOP_FUNDED_ORGS_SQL = _W + """,
per AS (SELECT frameworkProgramme, organisationID, COALESCE(SUM(ecContribution), 0) AS funding,
               COUNT(DISTINCT projectID) AS n_projects, first(name ORDER BY prog_rank, src_row) AS name
        FROM orgs WHERE organisationID IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY frameworkProgramme
                                              ORDER BY funding DESC, organisationID) AS INTEGER) AS rank FROM per)
SELECT frameworkProgramme, rank, organisationID, name, funding, n_projects FROM ranked WHERE rank <= 20"""

COUNTRY_COLLABORATION_PAIRS_SQL = _W + """,
per AS (SELECT frameworkProgramme, projectID, country, SUM(ecContribution) AS f FROM orgs
        WHERE country IS NOT NULL GROUP BY ALL)
SELECT a.frameworkProgramme, a.country AS c1, b.country AS c2, COUNT(*) AS n_projects,
       SUM(a.f) AS funding_c1, SUM(b.f) AS funding_c2
FROM per a JOIN per b ON a.frameworkProgramme = b.frameworkProgramme AND a.projectID = b.projectID
  AND a.country < b.country
GROUP BY ALL"""

PROGRAMME_YEAR_FUNDING_SQL = _W + """,
fp AS (SELECT projectID, year(startDate) AS start_year FROM projs
       QUALIFY row_number() OVER (PARTITION BY projectID ORDER BY prog_rank, src_row) = 1)
SELECT o.frameworkProgramme, CAST(fp.start_year AS INTEGER) AS start_year, COUNT(DISTINCT o.projectID) AS n_projects,
       COUNT(*) AS n_rows, COUNT(DISTINCT o.organisationID) AS n_orgs, SUM(o.ecContribution) AS funding,
       COUNT(*) FILTER (WHERE o.ecContribution > 0) AS funded_rows
FROM orgs o LEFT JOIN fp ON fp.projectID = o.projectID GROUP BY ALL"""

SELECTED_COUNTRY_PARTNERS_SQL = _W + f""",
sel AS (SELECT DISTINCT projectID, country AS selected FROM orgs WHERE country IN ({SELECTED_CODES_SQL}))
SELECT s.selected, o.country AS partner, COUNT(DISTINCT o.projectID) AS n_projects,
       COUNT(DISTINCT o.organisationID) AS n_partner_orgs
FROM sel s JOIN orgs o ON o.projectID = s.projectID AND o.country IS NOT NULL AND o.country <> s.selected
GROUP BY ALL"""

LATEST_LOADS_SQL = """
SELECT dataset, arg_max(published_at, (loaded_at, COALESCE(epoch_us(published_at), -9223372036854775807))) AS stored_at,
       MAX(loaded_at) AS loaded_at, COUNT(*) AS n_loads
FROM load_ledger GROUP BY dataset"""

APPROX_DISTINCT_ORGS_EXACT_SQL = _W + """
SELECT country, frameworkProgramme, CAST(COUNT(DISTINCT organisationID) AS DOUBLE) AS approx_orgs, COUNT(*) AS n_rows
FROM orgs WHERE country IS NOT NULL AND organisationID IS NOT NULL GROUP BY ALL"""


ORG_PARTNER_COUNTS_SQL = _W + """,
m AS (SELECT DISTINCT projectID, organisationID FROM orgs WHERE organisationID IS NOT NULL),
pr AS (SELECT DISTINCT a.organisationID AS a, b.organisationID AS x FROM m a JOIN m b
       ON a.projectID = b.projectID AND a.organisationID <> b.organisationID),
pc AS (SELECT DISTINCT a.organisationID AS a, o.country FROM m a JOIN orgs o
       ON o.projectID = a.projectID AND o.organisationID IS NOT NULL AND o.organisationID <> a.organisationID
       AND o.country IS NOT NULL)
SELECT m0.organisationID, COALESCE((SELECT COUNT(*) FROM pr WHERE pr.a = m0.organisationID), 0) AS n_partners,
       m0.n_projects, COALESCE((SELECT COUNT(*) FROM pc WHERE pc.a = m0.organisationID), 0) AS n_countries
FROM (SELECT organisationID, COUNT(*) AS n_projects FROM m GROUP BY 1) m0"""

ORG_COUNTRY_CHANGES_SQL = _W + """,
ided AS (SELECT *, prog_rank * 10000000000 + src_row AS ord FROM orgs WHERE organisationID IS NOT NULL),
per AS (SELECT organisationID, first(country ORDER BY ord) AS reported, COUNT(*) AS n_rows,
               COUNT(DISTINCT country) AS n FROM ided GROUP BY organisationID),
cs AS (SELECT organisationID, country, MIN(ord) AS seen FROM ided WHERE country IS NOT NULL GROUP BY ALL),
cl AS (SELECT organisationID, list(country ORDER BY seen) AS countries FROM cs GROUP BY organisationID)
SELECT p.organisationID, cl.countries, p.reported, p.n_rows FROM per p JOIN cl USING (organisationID)
WHERE p.n >= 2"""

SELECTED_COUNTRY_TREND_SQL = "WITH " + SELECTED_ROWS_CTE + """,
starts AS (SELECT projectID, CAST(year(startDate) AS INTEGER) AS start_year FROM projs
           QUALIFY row_number() OVER (PARTITION BY projectID ORDER BY prog_rank, src_row) = 1)
SELECT r.country, r.frameworkProgramme, s.start_year, COUNT(DISTINCT r.projectID) AS n_projects, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE r.ecContribution > 0) AS funded_rows, COALESCE(SUM(r.ecContribution), 0) AS funding
FROM rows r LEFT JOIN starts s ON s.projectID IS NOT DISTINCT FROM r.projectID
GROUP BY ALL"""

SAVE_CURATED_TABLES_SQL = _W + """,
o AS (SELECT frameworkProgramme, COUNT(*) AS org_rows, COALESCE(SUM(ecContribution), 0) AS ec_total
      FROM orgs GROUP BY 1),
p AS (SELECT frameworkProgramme, COUNT(*) AS project_rows FROM projs GROUP BY 1)
SELECT COALESCE(o.frameworkProgramme, p.frameworkProgramme) AS frameworkProgramme,
       COALESCE(o.org_rows, 0) AS org_rows, COALESCE(p.project_rows, 0) AS project_rows,
       COALESCE(o.ec_total, 0) AS ec_total
FROM o FULL JOIN p ON o.frameworkProgramme = p.frameworkProgramme"""

# Row counts of the four reports saved for selectors NZ GB pacific on run date 2027-01-04.
WRITE_REPORT_BUNDLE_SQL = "WITH " + SELECTED_ROWS_CTE + """,
data_date AS (
  SELECT CAST(timezone('UTC', arg_max(published_at, (loaded_at, COALESCE(epoch_us(published_at),
                                                     -9223372036854775807)))) AS DATE) AS d
  FROM load_ledger WHERE dataset = 'HORIZON'),
counts AS (
  SELECT 'participation_report' AS report, (SELECT COUNT(*) FROM rows) AS n_rows
  UNION ALL SELECT 'org_summary', (SELECT COUNT(DISTINCT PIC) FROM rows)
  UNION ALL SELECT 'project_summary', (SELECT COUNT(*) FROM (SELECT DISTINCT projectAcronym FROM rows))
  UNION ALL SELECT 'country_summary', (SELECT COUNT(DISTINCT country) FROM rows))
SELECT report, 'NZ_GB_pacific' AS selectors, (SELECT d FROM data_date) AS data_date,
       DATE '2027-01-04' AS run_date, n_rows
FROM counts"""

# The streamed ledger ends equal to the batch reading of the ledger.
LEDGER_STREAM_LATEST_SQL = LATEST_LOADS_SQL

PARTICIPATION_STREAM_TOTALS_SQL = _W + """
SELECT frameworkProgramme, country, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE ecContribution > 0) AS funded_rows,
       COALESCE(SUM(ecContribution), 0) AS funding
FROM orgs GROUP BY ALL"""

# Components as a reachability closure: fine for checking small tables, quadratic in a component's size.
ORG_COLLABORATION_COMPONENTS_SQL = """
WITH RECURSIVE m AS (SELECT DISTINCT organisationID AS o, projectID AS p FROM participations
                     WHERE organisationID IS NOT NULL),
edges AS (SELECT DISTINCT a.o AS x, b.o AS y FROM m a JOIN m b ON a.p = b.p),
reach(x, y) AS (SELECT x, y FROM edges UNION SELECT r.x, e.y FROM reach r JOIN edges e ON r.y = e.x),
comp AS (SELECT x AS organisationID, MIN(y) AS component FROM reach GROUP BY x)
SELECT organisationID, component, COUNT(*) OVER (PARTITION BY component) AS component_size FROM comp"""
