"""Reference SQL (DuckDB dialect) for the participation queries.

Each constant states what one query returns, over the landed tables
registered as views under their own names. The tests run these statements
with DuckDB and compare the results with the Spark jobs.
"""

from grantflow import dimensions as D

_CLEAN = r"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(trim({c}) AS DECIMAL(20,2)) END"

# Curated organisation and project rows, as common table expressions.
CURATED_CTE = f"""
orgs AS (
  SELECT programme AS frameworkProgramme, src_row, projectID, projectAcronym, organisationID, name, shortName,
         country, activityType, role, SME, "order",
         {_CLEAN.format(c='ecContribution')} AS ecContribution,
         {_CLEAN.format(c='netEcContribution')} AS netEcContribution,
         {_CLEAN.format(c='totalCost')} AS totalCost,
         CASE programme WHEN 'FP7' THEN 1 WHEN 'H2020' THEN 2 WHEN 'HORIZON' THEN 3 ELSE 4 END AS prog_rank
  FROM participations),
projs AS (
  SELECT programme AS frameworkProgramme, src_row, id AS projectID, acronym, status, title, startDate, endDate,
         {_CLEAN.format(c='totalCost')} AS totalCost, {_CLEAN.format(c='ecMaxContribution')} AS ecMaxContribution,
         ecSignatureDate, fundingScheme, subCall,
         CASE programme WHEN 'FP7' THEN 1 WHEN 'H2020' THEN 2 WHEN 'HORIZON' THEN 3 ELSE 4 END AS prog_rank
  FROM projects)"""

# Extract codes of the selection NZ, GB and the Pacific set.
SELECTED_CODES_SQL = ", ".join(f"'{c}'" for c in ["NZ", "UK"] + D.COUNTRY_SETS["pacific"])

_ROWS_CTE = """
rows_all AS (
  SELECT o.frameworkProgramme, o.projectID, o.projectAcronym, p.title, p.ecSignatureDate, p.startDate, p.endDate,
         o.country, COALESCE(c.name, '') AS countryName, COALESCE(o.organisationID, -1) AS PIC,
         o.name AS Organisation, o.shortName, o.activityType, o.SME, p.fundingScheme AS typeOfAction, p.subCall,
         o."order", o.role, o.ecContribution, o.netEcContribution, o.totalCost,
         o.prog_rank, o.src_row, p.src_row AS p_src_row
  FROM orgs o
  LEFT JOIN projs p ON o.projectID IS NOT DISTINCT FROM p.projectID
  LEFT JOIN country_codes c ON c.code = upper(CASE WHEN o.country = 'UK' THEN 'GB' ELSE o.country END)),
rows AS (SELECT * FROM rows_all WHERE country IN ({codes}))"""

# Curated tables plus the selected report rows (rows_all unfiltered, rows for the selection).
SELECTED_ROWS_CTE = CURATED_CTE + "," + _ROWS_CTE.format(codes=SELECTED_CODES_SQL)

_PREFIX = "WITH " + SELECTED_ROWS_CTE

PARTICIPATION_REPORT_SQL = _PREFIX + """
SELECT frameworkProgramme, projectID, projectAcronym, title, ecSignatureDate, startDate, endDate, country,
       countryName, PIC, Organisation, shortName, activityType, SME, typeOfAction, subCall, "order", role,
       ecContribution, netEcContribution, totalCost
FROM rows"""


def _per_programme() -> str:
    parts = []
    for p in D.PROGRAMME_NAMES:
        parts.append(f"COUNT(DISTINCT CASE WHEN frameworkProgramme = '{p}' THEN projectID END) AS num_projects_{p}")
        parts.append(f"COUNT(*) FILTER (WHERE frameworkProgramme = '{p}' AND ecContribution > 0) "
                     f"AS num_funded_projects_{p}")
        parts.append(f"COALESCE(SUM(ecContribution) FILTER (WHERE frameworkProgramme = '{p}'), 0) "
                     f"AS total_ecContribution_{p}")
    return ",\n       ".join(parts)


_ORG_SUMMARY_BODY = """
SELECT PIC,
       first(Organisation ORDER BY prog_rank, src_row, p_src_row) AS Organisation,
       first(shortName ORDER BY prog_rank, src_row, p_src_row) AS shortName,
       first(country ORDER BY prog_rank, src_row, p_src_row) AS country,
       first(countryName ORDER BY prog_rank, src_row, p_src_row) AS countryName,
       first(activityType ORDER BY prog_rank, src_row, p_src_row) AS activityType,
       first(SME ORDER BY prog_rank, src_row, p_src_row) AS SME,
       COUNT(DISTINCT projectID) AS projectCount,
       string_agg(DISTINCT frameworkProgramme, ', ' ORDER BY frameworkProgramme) AS frameworkProgrammes,
       COALESCE(SUM(ecContribution), 0) AS total_ecContribution,
       """ + _per_programme() + """
FROM {source} GROUP BY PIC"""

ORG_SUMMARY_SQL = _PREFIX + _ORG_SUMMARY_BODY.format(source="rows")

ALL_ORGS_SUMMARY_SQL = _PREFIX + _ORG_SUMMARY_BODY.format(source="rows_all")

_COUNTRY_SUMMARY_BODY = """,
acr AS (SELECT country, projectAcronym, MIN(prog_rank * 10000000000 + src_row) AS seen FROM {source}
        GROUP BY country, projectAcronym),
acr_list AS (SELECT country, list(projectAcronym ORDER BY seen) AS projectAcronyms FROM acr GROUP BY country),
agg AS (
  SELECT country, MIN(countryName) AS countryName,
       """ + _per_programme() + """,
       COUNT(DISTINCT projectID) AS total_projects,
       COUNT(*) FILTER (WHERE ecContribution > 0) AS total_funded_projects,
       COALESCE(SUM(ecContribution), 0) AS total_funding
  FROM {source} GROUP BY country)
SELECT a.country, a.countryName, l.projectAcronyms, """ + ", ".join(
    f"a.{m}_{p}" for p in D.PROGRAMME_NAMES
    for m in ("num_projects", "num_funded_projects", "total_ecContribution")) + """,
       a.total_projects, a.total_funded_projects, a.total_funding
FROM agg a JOIN acr_list l ON a.country IS NOT DISTINCT FROM l.country"""

COUNTRY_SUMMARY_SQL = _PREFIX + _COUNTRY_SUMMARY_BODY.format(source="rows")

ALL_COUNTRIES_SUMMARY_SQL = (_PREFIX + ", rows_c AS (SELECT * FROM rows_all WHERE country IS NOT NULL)"
                             + _COUNTRY_SUMMARY_BODY.format(source="rows_c"))

PROJECT_SUMMARY_SQL = _PREFIX + """,
firsts AS (
  SELECT projectAcronym,
         first(frameworkProgramme ORDER BY prog_rank, src_row, p_src_row) AS frameworkProgramme,
         first(projectID ORDER BY prog_rank, src_row, p_src_row) AS projectID,
         first(title ORDER BY prog_rank, src_row, p_src_row) AS title,
         first(ecSignatureDate ORDER BY prog_rank, src_row, p_src_row) AS ecSignatureDate,
         first(startDate ORDER BY prog_rank, src_row, p_src_row) AS startDate,
         first(endDate ORDER BY prog_rank, src_row, p_src_row) AS endDate,
         first(typeOfAction ORDER BY prog_rank, src_row, p_src_row) AS typeOfAction,
         first(subCall ORDER BY prog_rank, src_row, p_src_row) AS subCall
  FROM rows GROUP BY projectAcronym),
m AS (SELECT projectAcronym, country, MIN(prog_rank * 10000000000 + src_row) AS seen FROM rows
      GROUP BY projectAcronym, country),
ml AS (SELECT projectAcronym, list(country ORDER BY seen) AS matchedCountries FROM m GROUP BY projectAcronym),
a AS (SELECT projectAcronym, country, MIN(prog_rank * 10000000000 + src_row) AS seen FROM orgs
      WHERE projectAcronym IN (SELECT projectAcronym FROM rows) GROUP BY projectAcronym, country),
al AS (SELECT projectAcronym, list(country ORDER BY seen) AS allCountries FROM a GROUP BY projectAcronym),
sm AS (SELECT projectID, SUM(ecContribution) FILTER (WHERE ecContribution > 0) AS s FROM rows GROUP BY projectID),
am AS (SELECT projectID, SUM(ecContribution) FILTER (WHERE ecContribution > 0) AS s FROM orgs GROUP BY projectID)
SELECT f.frameworkProgramme, f.projectID, f.projectAcronym, f.title, f.ecSignatureDate, f.startDate, f.endDate,
       f.typeOfAction, f.subCall, COALESCE(sm.s, 0) AS country_ecContribution,
       COALESCE(am.s, 0) AS total_ecContribution,
       CASE WHEN f.projectAcronym IS NOT NULL THEN ml.matchedCountries END AS matchedCountries,
       CASE WHEN f.projectAcronym IS NOT NULL THEN al.allCountries END AS allCountries
FROM firsts f
LEFT JOIN ml ON f.projectAcronym IS NOT DISTINCT FROM ml.projectAcronym
LEFT JOIN al ON f.projectAcronym = al.projectAcronym
LEFT JOIN sm ON f.projectID IS NOT DISTINCT FROM sm.projectID
LEFT JOIN am ON f.projectID IS NOT DISTINCT FROM am.projectID"""

PROJECT_SUMMARY_BY_ID_SQL = _PREFIX + """,
firsts AS (
  SELECT projectID,
         first(frameworkProgramme ORDER BY prog_rank, src_row, p_src_row) AS frameworkProgramme,
         first(projectAcronym ORDER BY prog_rank, src_row, p_src_row) AS projectAcronym,
         first(title ORDER BY prog_rank, src_row, p_src_row) AS title,
         first(ecSignatureDate ORDER BY prog_rank, src_row, p_src_row) AS ecSignatureDate,
         first(startDate ORDER BY prog_rank, src_row, p_src_row) AS startDate,
         first(endDate ORDER BY prog_rank, src_row, p_src_row) AS endDate,
         first(typeOfAction ORDER BY prog_rank, src_row, p_src_row) AS typeOfAction,
         first(subCall ORDER BY prog_rank, src_row, p_src_row) AS subCall
  FROM rows GROUP BY projectID),
m AS (SELECT projectID, country, MIN(prog_rank * 10000000000 + src_row) AS seen FROM rows GROUP BY projectID, country),
ml AS (SELECT projectID, list(country ORDER BY seen) AS matchedCountries FROM m GROUP BY projectID),
a AS (SELECT projectID, country, MIN(prog_rank * 10000000000 + src_row) AS seen FROM orgs
      WHERE projectID IN (SELECT projectID FROM rows) GROUP BY projectID, country),
al AS (SELECT projectID, list(country ORDER BY seen) AS allCountries FROM a GROUP BY projectID),
sm AS (SELECT projectID, SUM(ecContribution) FILTER (WHERE ecContribution > 0) AS s FROM rows GROUP BY projectID),
am AS (SELECT projectID, SUM(ecContribution) FILTER (WHERE ecContribution > 0) AS s FROM orgs GROUP BY projectID)
SELECT f.projectID, f.frameworkProgramme, f.projectAcronym, f.title, f.ecSignatureDate, f.startDate, f.endDate,
       f.typeOfAction, f.subCall, COALESCE(sm.s, 0) AS country_ecContribution,
       COALESCE(am.s, 0) AS total_ecContribution, ml.matchedCountries, al.allCountries
FROM firsts f
LEFT JOIN ml ON f.projectID IS NOT DISTINCT FROM ml.projectID
LEFT JOIN al ON f.projectID = al.projectID
LEFT JOIN sm ON f.projectID IS NOT DISTINCT FROM sm.projectID
LEFT JOIN am ON f.projectID IS NOT DISTINCT FROM am.projectID"""

COMBINE_PROGRAMMES_SQL = "WITH " + CURATED_CTE + """
SELECT frameworkProgramme, src_row, projectID, projectAcronym, organisationID, name, shortName, country,
       activityType, role, SME, "order", ecContribution, netEcContribution, totalCost FROM orgs"""

CURATED_PROJECTS_SQL = "WITH " + CURATED_CTE + """
SELECT frameworkProgramme, src_row, projectID, acronym, status, title, startDate, endDate, totalCost,
       ecMaxContribution, ecSignatureDate, fundingScheme, subCall FROM projs"""

ATTACH_PROJECTS_SQL = "WITH " + CURATED_CTE + """
SELECT o.src_row AS org_src_row, p.src_row AS project_src_row, o.projectID, o.frameworkProgramme, p.title,
       p.fundingScheme, p.subCall, p.ecSignatureDate, p.startDate, p.endDate
FROM orgs o LEFT JOIN projs p ON o.projectID IS NOT DISTINCT FROM p.projectID"""

COUNTRY_NAMES_SQL = """
SELECT p.country, COALESCE(MIN(c.name), '') AS countryName, COUNT(*) AS n_rows
FROM participations p
LEFT JOIN country_codes c ON c.code = upper(CASE WHEN p.country = 'UK' THEN 'GB' ELSE p.country END)
GROUP BY p.country"""

_LINK = """concat('=HYPERLINK("{base}', CAST({col} AS VARCHAR), '", "', CAST({col} AS VARCHAR), '")')"""

ENTITY_LINKS_SQL = _PREFIX + f"""
SELECT DISTINCT PIC, projectID, {_LINK.format(base=D.ORG_URL, col='PIC')} AS orgLink,
       {_LINK.format(base=D.PROJECT_URL, col='projectID')} AS projectLink
FROM rows"""

# Selectors NZ, gb, pacific, nordics, EL, ZZ, NA as (selector, extract code) pairs.
_SELECTOR_PAIRS = ([("NZ", "NZ"), ("gb", "UK")] + [("pacific", c) for c in D.COUNTRY_SETS["pacific"]]
                   + [("nordics", c) for c in D.COUNTRY_SETS["nordics"]] + [("EL", "EL"), ("ZZ", "ZZ"), ("NA", "NA")])

RESOLVE_COUNTRY_SELECTORS_SQL = "WITH sel(selector, code) AS (VALUES " + ", ".join(
    f"('{s}', '{c}')" for s, c in _SELECTOR_PAIRS) + """)
SELECT s.selector, s.code,
       EXISTS (SELECT 1 FROM country_codes k
               WHERE k.code = CASE WHEN s.code = 'UK' THEN 'GB' ELSE s.code END) AS valid
FROM sel s"""
