"""Independent SQL statements of what the jobs in :mod:`surveyspark.plans.jobs` return.

Each constant is an independent statement of what a job returns, written in
plain SQL over the same tables registered as views under their names
(``members``, ``women``, ``children``, ``value_labels``, ``survey_registry``,
``fuel_indicators``).  The tests run them in DuckDB and compare with the
Spark jobs; they are checks, not part of any job.  Rounding is half-even
(``round_even``); weights are summed as raw integers and scaled afterwards.
"""

# ----------------------------------------------------------------------------
# Links and filters
# ----------------------------------------------------------------------------

MEMBER_KEYS_AS_WOMEN_KEYS_SQL = """
SELECT survey_id, hv001, hv002, hvidx, hv001 AS v001, hv002 AS v002, hvidx AS v003
FROM members
"""

DE_FACTO_MEMBERS_SQL = """
SELECT survey_id, hv001, hv002, hvidx, hv103 FROM members WHERE hv103 = 1
"""

LISTED_CHILD_RECORDS_SQL = """
SELECT survey_id, v001, v002, b16, b19, h31, m19, m19a
FROM children WHERE b16 IS NOT NULL AND b16 >= 1
"""

MEMBERS_WITH_CHILD_RECORDS_SQL = """
SELECT m.survey_id, m.hv001, m.hv002, m.hvidx, m.hc57, k.b19, k.h31, k.m19, k.m19a
FROM (SELECT * FROM members WHERE hv103 = 1) m
LEFT JOIN (SELECT * FROM children WHERE b16 >= 1) k
  ON m.survey_id = k.survey_id AND m.hv001 = k.v001 AND m.hv002 = k.v002 AND m.hvidx = k.b16
"""

UNDER_FIVE_MEMBERS_SQL = """
SELECT m.survey_id, m.hv001, m.hv002, m.hvidx, k.b19, m.hc57
FROM (SELECT * FROM members WHERE hv103 = 1) m
JOIN (SELECT * FROM children WHERE b16 >= 1) k
  ON m.survey_id = k.survey_id AND m.hv001 = k.v001 AND m.hv002 = k.v002 AND m.hvidx = k.b16
WHERE k.b19 < 60
"""

MEMBERS_WITH_INTERVIEWS_SQL = """
SELECT m.survey_id, m.hv001, m.hv002, m.hvidx, m.hv226, w.v005, w.v012, w.v457
FROM (SELECT * FROM members WHERE hv103 = 1) m
JOIN women w
  ON m.survey_id = w.survey_id AND m.hv001 = w.v001 AND m.hv002 = w.v002 AND m.hvidx = w.v003
"""

WOMEN_DESIGN_COLUMNS_SQL = """
SELECT survey_id, v001 AS k1, v002 AS k2, v003 AS k3,
       CAST(v005 AS DOUBLE) / 1000000.0 AS survey_weight,
       v021 AS cluster, v023 AS strata
FROM women
"""

# ----------------------------------------------------------------------------
# Recodes and derived variables
# ----------------------------------------------------------------------------

ELECTRICITY_INDICATOR_SQL = """
SELECT survey_id, hv001, hv002, hvidx, hv206 AS value,
       CAST(CASE WHEN hv206 = 1 THEN 1 WHEN hv206 = 0 THEN 0 END AS INTEGER) AS indicator
FROM members
"""

SOLID_FUEL_SQL = """
SELECT survey_id, hv001, hv002, hvidx, hv226,
       CAST(CASE WHEN hv226 IN (1, 2, 3, 4, 12) THEN 0
                 WHEN hv226 BETWEEN 5 AND 11 THEN 1 END AS INTEGER) AS dirtyfuel
FROM members
"""

HOUSEHOLD_ELECTRICITY_SQL = """
SELECT survey_id, hv001, hv002, hvidx, hv206,
       CAST(CASE WHEN hv206 = 1 THEN 1 WHEN hv206 = 0 THEN 0 END AS INTEGER) AS elec
FROM members
"""

OUTDOOR_COOKING_SQL = """
SELECT survey_id, hv001, hv002, hvidx, hv241,
       CAST(CASE WHEN hv241 = 3 THEN 1 WHEN hv241 IN (1, 2) THEN 0 END AS INTEGER) AS outsidecook
FROM members
"""

FREQUENT_SMOKING_SQL = """
SELECT survey_id, hv001, hv002, hvidx, hv252,
       CAST(CASE WHEN hv252 IN (1, 2, 3) THEN 1 WHEN hv252 IN (0, 4) THEN 0 END AS INTEGER)
         AS smoking_frequent
FROM members
"""

MALE_HEAD_SQL = """
SELECT survey_id, hv001, hv002, hvidx, hv219,
       CAST(CASE WHEN hv219 = 1 THEN 1 WHEN hv219 = 2 THEN 0 END AS INTEGER) AS male_head
FROM members
"""

URBAN_RESIDENCE_SQL = """
SELECT survey_id, hv001, hv002, hvidx, hv025,
       CAST(CASE WHEN hv025 = 1 THEN 1 WHEN hv025 = 2 THEN 0 END AS INTEGER) AS urban
FROM members
"""

MALE_MEMBER_SQL = """
SELECT survey_id, hv001, hv002, hvidx, hv104,
       CAST(CASE WHEN hv104 = 1 THEN 1 WHEN hv104 = 2 THEN 0 END AS INTEGER) AS male
FROM members
"""

WOMEN_ANEMIA_SQL = """
SELECT survey_id, v001, v002, v003, v457,
       CAST(CASE WHEN v457 IN (1, 2, 3) THEN 1 WHEN v457 = 4 THEN 0 END AS INTEGER) AS anemic
FROM women
"""

TERMINATED_PREGNANCY_SQL = """
SELECT survey_id, v001, v002, v003, v228,
       CAST(CASE WHEN v228 = 1 THEN 1 WHEN v228 = 0 THEN 0 END AS INTEGER) AS pregterm
FROM women
"""

HYPERTENSION_BY_REGISTRY_COLUMN_SQL = """
WITH src AS (
  SELECT w.survey_id, w.v001, w.v002, w.v003,
         CASE WHEN r.hypertension_var IN ('s1110a', 'chd02') THEN r.hypertension_var END
           AS source_var,
         CASE r.hypertension_var WHEN 's1110a' THEN w.s1110a WHEN 'chd02' THEN w.chd02 END
           AS code
  FROM women w LEFT JOIN survey_registry r ON w.survey_id = r.survey_id
)
SELECT survey_id, v001, v002, v003, source_var,
       CAST(CASE WHEN code = 1 THEN 1 WHEN code = 0 THEN 0 END AS INTEGER) AS hypertension
FROM src
"""

CHILD_COUGH_SQL = """
SELECT survey_id, v001, v002, v003, bidx, h31,
       CAST(CASE WHEN h31 IN (1, 2) THEN 1 WHEN h31 = 0 THEN 0 END AS INTEGER) AS cough
FROM children
"""

CHILD_ANEMIA_6_TO_59_MONTHS_SQL = """
SELECT m.survey_id, m.hv001, m.hv002, m.hvidx, k.b19, m.hc57,
       CAST(CASE WHEN k.b19 BETWEEN 6 AND 59 THEN
              CASE WHEN m.hc57 IN (1, 2, 3) THEN 1 WHEN m.hc57 = 4 THEN 0 END
            END AS INTEGER) AS anemic
FROM (SELECT * FROM members WHERE hv103 = 1) m
JOIN (SELECT * FROM children WHERE b16 >= 1) k
  ON m.survey_id = k.survey_id AND m.hv001 = k.v001 AND m.hv002 = k.v002 AND m.hvidx = k.b16
WHERE k.b19 < 60
"""

LOW_BIRTHWEIGHT_FROM_CARD_SQL = """
SELECT survey_id, v001, v002, v003, bidx, m19, m19a,
       CAST(CASE WHEN m19 IS NOT NULL AND m19a IN (1)
                 THEN CASE WHEN m19 < 2500 THEN 1 ELSE 0 END END AS INTEGER) AS low_birthweight
FROM children
"""

AGE_BANDS_SQL = """
SELECT 'women' AS population, survey_id, v012 AS value,
       CASE WHEN v012 >= 15 AND v012 < 20 THEN '15-19'
            WHEN v012 >= 20 AND v012 < 25 THEN '20-24'
            WHEN v012 >= 25 AND v012 < 30 THEN '25-29'
            WHEN v012 >= 30 AND v012 < 35 THEN '30-34'
            WHEN v012 >= 35 AND v012 < 40 THEN '35-39'
            WHEN v012 >= 40 AND v012 < 45 THEN '40-44'
            WHEN v012 >= 45 AND v012 < 50 THEN '45-49' END AS age_group
FROM women
UNION ALL
SELECT 'children' AS population, survey_id, b19 AS value,
       CASE WHEN b19 >= 0 AND b19 < 6 THEN '<6'
            WHEN b19 >= 6 AND b19 < 12 THEN '6-11'
            WHEN b19 >= 12 AND b19 < 24 THEN '12-23'
            WHEN b19 >= 24 AND b19 < 36 THEN '24-35'
            WHEN b19 >= 36 AND b19 < 48 THEN '36-47'
            WHEN b19 >= 48 AND b19 < 60 THEN '48-59' END AS age_group
FROM children
"""

WEALTH_FACTOR_RICHEST_FIRST_SQL = """
WITH lab AS (
  SELECT DISTINCT survey_id, code, label FROM value_labels WHERE variable = 'hv270'
), lvl AS (
  SELECT survey_id, code, label,
         CAST(row_number() OVER (PARTITION BY survey_id
              ORDER BY CASE WHEN label = 'richest' THEN 0 ELSE 1 END, code) AS INTEGER)
           AS level_index
  FROM lab
)
SELECT m.survey_id, m.hv001, m.hv002, m.hvidx, m.hv270,
       l.label AS wealth_factor, l.level_index
FROM members m LEFT JOIN lvl l ON m.survey_id = l.survey_id AND m.hv270 = l.code
"""

CHILD_AGE_IN_YEARS_SQL = """
SELECT survey_id, v001, v002, v003, bidx, b19,
       CAST(b19 AS DOUBLE) * (CAST(1 AS DOUBLE) / 12) AS age
FROM children
"""

REGION_STRATIFIER_SQL = """
SELECT survey_id, hv001, hv002, hvidx, hv024, hv024 AS region FROM members
"""

REGION_LABELS_SQL = """
WITH codes AS (SELECT DISTINCT survey_id, hv024 AS code FROM members),
lab AS (SELECT DISTINCT survey_id, code, label FROM value_labels WHERE variable = 'hv024')
SELECT c.survey_id, c.code, COALESCE(l.label, CAST(c.code AS VARCHAR)) AS label
FROM codes c LEFT JOIN lab l ON c.survey_id = l.survey_id AND c.code = l.code
"""

CODEBOOK_SQL = """
SELECT DISTINCT survey_id, variable, code, label FROM value_labels
"""

# ----------------------------------------------------------------------------
# The two analysis populations
# ----------------------------------------------------------------------------

# Women's rows with derived variables plus the raw weight v005.
WOMEN_ROWS_SQL = """
SELECT j.survey_id, j.v001, j.v002, j.v003,
  CAST(CASE WHEN v457 IN (1, 2, 3) THEN 1 WHEN v457 = 4 THEN 0 END AS INTEGER) AS anemic,
  CAST(CASE WHEN v228 = 1 THEN 1 WHEN v228 = 0 THEN 0 END AS INTEGER) AS pregterm,
  CAST(CASE WHEN (CASE r.hypertension_var WHEN 's1110a' THEN s1110a
                                          WHEN 'chd02' THEN chd02 END) = 1 THEN 1
            WHEN (CASE r.hypertension_var WHEN 's1110a' THEN s1110a
                                          WHEN 'chd02' THEN chd02 END) = 0 THEN 0
       END AS INTEGER) AS hypertension,
  CAST(CASE WHEN hv226 IN (1, 2, 3, 4, 12) THEN 0 WHEN hv226 BETWEEN 5 AND 11 THEN 1 END
       AS INTEGER) AS dirtyfuel,
  CAST(CASE WHEN v119 = 1 THEN 1 WHEN v119 = 0 THEN 0 END AS INTEGER) AS elec,
  CAST(CASE WHEN hv241 = 3 THEN 1 WHEN hv241 IN (1, 2) THEN 0 END AS INTEGER) AS outsidecook,
  CAST(CASE WHEN hv252 IN (1, 2, 3) THEN 1 WHEN hv252 IN (0, 4) THEN 0 END AS INTEGER)
    AS smoking_frequent,
  l.label AS wealth_factor,
  CAST(CASE WHEN v151 = 1 THEN 1 WHEN v151 = 2 THEN 0 END AS INTEGER) AS male_head,
  CAST(CASE WHEN v025 = 1 THEN 1 WHEN v025 = 2 THEN 0 END AS INTEGER) AS urban,
  CAST(0 AS INTEGER) AS male,
  v012 AS age,
  CASE WHEN v012 >= 15 AND v012 < 20 THEN '15-19' WHEN v012 >= 20 AND v012 < 25 THEN '20-24'
       WHEN v012 >= 25 AND v012 < 30 THEN '25-29' WHEN v012 >= 30 AND v012 < 35 THEN '30-34'
       WHEN v012 >= 35 AND v012 < 40 THEN '35-39' WHEN v012 >= 40 AND v012 < 45 THEN '40-44'
       WHEN v012 >= 45 AND v012 < 50 THEN '45-49' END AS age_group,
  v024 AS region, hv270 AS wealth,
  CAST(v005 AS DOUBLE) / 1000000.0 AS survey_weight,
  v021 AS cluster, v023 AS strata,
  v005 AS raw_weight
FROM (
  SELECT m.hv226, m.hv241, m.hv252, m.hv270, w.*
  FROM (SELECT * FROM members WHERE hv103 = 1) m
  JOIN women w ON m.survey_id = w.survey_id AND m.hv001 = w.v001
              AND m.hv002 = w.v002 AND m.hvidx = w.v003
) j
LEFT JOIN survey_registry r ON j.survey_id = r.survey_id
LEFT JOIN (SELECT DISTINCT survey_id, code, label FROM value_labels WHERE variable = 'hv270') l
  ON j.survey_id = l.survey_id AND j.hv270 = l.code
"""

WOMEN_POPULATION_SQL = f"""
SELECT survey_id, v001, v002, v003, anemic, pregterm, hypertension, dirtyfuel, elec,
       outsidecook, smoking_frequent, wealth_factor, male_head, urban, male, age, age_group,
       region, wealth, survey_weight, cluster, strata
FROM ({WOMEN_ROWS_SQL}) p
"""

# Children's rows with derived variables plus the raw weight hv005 and that of anemia.
CHILDREN_ROWS_SQL = """
SELECT j.survey_id, j.hv001, j.hv002, j.hvidx,
  CAST(CASE WHEN b19 BETWEEN 6 AND 59 THEN
         CASE WHEN hc57 IN (1, 2, 3) THEN 1 WHEN hc57 = 4 THEN 0 END END AS INTEGER) AS anemic,
  CAST(CASE WHEN h31 IN (1, 2) THEN 1 WHEN h31 = 0 THEN 0 END AS INTEGER) AS cough,
  CAST(CASE WHEN m19 IS NOT NULL AND m19a IN (1)
            THEN CASE WHEN m19 < 2500 THEN 1 ELSE 0 END END AS INTEGER) AS low_birthweight,
  CAST(CASE WHEN hv226 IN (1, 2, 3, 4, 12) THEN 0 WHEN hv226 BETWEEN 5 AND 11 THEN 1 END
       AS INTEGER) AS dirtyfuel,
  CAST(CASE WHEN hv206 = 1 THEN 1 WHEN hv206 = 0 THEN 0 END AS INTEGER) AS elec,
  CAST(CASE WHEN hv241 = 3 THEN 1 WHEN hv241 IN (1, 2) THEN 0 END AS INTEGER) AS outsidecook,
  CAST(CASE WHEN hv252 IN (1, 2, 3) THEN 1 WHEN hv252 IN (0, 4) THEN 0 END AS INTEGER)
    AS smoking_frequent,
  l.label AS wealth_factor,
  CAST(CASE WHEN hv219 = 1 THEN 1 WHEN hv219 = 2 THEN 0 END AS INTEGER) AS male_head,
  CAST(CASE WHEN hv025 = 1 THEN 1 WHEN hv025 = 2 THEN 0 END AS INTEGER) AS urban,
  CAST(CASE WHEN hv104 = 1 THEN 1 WHEN hv104 = 2 THEN 0 END AS INTEGER) AS male,
  CAST(b19 AS DOUBLE) * (CAST(1 AS DOUBLE) / 12) AS age,
  CASE WHEN b19 >= 0 AND b19 < 6 THEN '<6' WHEN b19 >= 6 AND b19 < 12 THEN '6-11'
       WHEN b19 >= 12 AND b19 < 24 THEN '12-23' WHEN b19 >= 24 AND b19 < 36 THEN '24-35'
       WHEN b19 >= 36 AND b19 < 48 THEN '36-47' WHEN b19 >= 48 AND b19 < 60 THEN '48-59'
  END AS age_group,
  hv024 AS region, hv270 AS wealth,
  CAST(hv005 AS DOUBLE) / 1000000.0 AS survey_weight,
  hv021 AS cluster, hv023 AS strata,
  hv005 AS raw_weight, CASE WHEN r.weight_var = 'hv028' THEN hv028 ELSE hv005 END AS anemia_weight
FROM (
  SELECT m.*, k.b19, k.h31, k.m19, k.m19a
  FROM (SELECT * FROM members WHERE hv103 = 1) m
  JOIN (SELECT * FROM children WHERE b16 >= 1) k
    ON m.survey_id = k.survey_id AND m.hv001 = k.v001 AND m.hv002 = k.v002 AND m.hvidx = k.b16
  WHERE k.b19 < 60
) j
LEFT JOIN survey_registry r ON j.survey_id = r.survey_id
LEFT JOIN (SELECT DISTINCT survey_id, code, label FROM value_labels WHERE variable = 'hv270') l
  ON j.survey_id = l.survey_id AND j.hv270 = l.code
"""

CHILDREN_POPULATION_SQL = f"""
SELECT survey_id, hv001, hv002, hvidx, anemic, cough, low_birthweight, dirtyfuel, elec,
       outsidecook, smoking_frequent, wealth_factor, male_head, urban, male, age, age_group,
       region, wealth, survey_weight, cluster, strata
FROM ({CHILDREN_ROWS_SQL}) p
"""

# One row per population row, outcome and stratifier, with the outcome's raw weight.
_CROSSTAB_LONG = f"""
WITH wp AS ({WOMEN_ROWS_SQL}), cp AS ({CHILDREN_ROWS_SQL}),
long AS (
  SELECT survey_id, 'women' AS population, o.outcome, s.stratifier,
         CASE s.stratifier WHEN 'region' THEN region ELSE wealth END AS code,
         CASE o.outcome WHEN 'anemic' THEN anemic WHEN 'pregterm' THEN pregterm
                        ELSE hypertension END AS y,
         raw_weight AS w
  FROM wp,
       (VALUES ('anemic'), ('pregterm'), ('hypertension')) o(outcome),
       (VALUES ('region'), ('wealth')) s(stratifier)
  UNION ALL
  SELECT survey_id, 'children' AS population, o.outcome, s.stratifier,
         CASE s.stratifier WHEN 'region' THEN region ELSE wealth END AS code,
         CASE o.outcome WHEN 'anemic' THEN anemic WHEN 'cough' THEN cough
                        ELSE low_birthweight END AS y,
         CASE o.outcome WHEN 'anemic' THEN anemia_weight ELSE raw_weight END AS w
  FROM cp,
       (VALUES ('anemic'), ('cough'), ('low_birthweight')) o(outcome),
       (VALUES ('region'), ('wealth')) s(stratifier)
),
cells AS (
  SELECT survey_id, population, outcome, stratifier, code,
         CAST(count(*) FILTER (WHERE y = 0) AS BIGINT) AS no_n,
         CAST(count(*) FILTER (WHERE y = 1) AS BIGINT) AS yes_n,
         CAST(COALESCE(sum(w) FILTER (WHERE y = 0), 0) AS BIGINT) AS no_raw,
         CAST(COALESCE(sum(w) FILTER (WHERE y = 1), 0) AS BIGINT) AS yes_raw
  FROM long WHERE y IS NOT NULL AND code IS NOT NULL
  GROUP BY ALL
)
"""

CROSSTAB_COUNTS_SQL = _CROSSTAB_LONG + """
SELECT survey_id, population, outcome, stratifier, CAST(code AS INTEGER) AS code,
       no_n, yes_n, no_n + yes_n AS total_n,
       round_even(100.0 * no_n / (no_n + yes_n), 2) AS no_pct,
       round_even(100.0 * yes_n / (no_n + yes_n), 2) AS yes_pct
FROM cells
"""

CROSSTAB_WEIGHT_SUMS_SQL = _CROSSTAB_LONG + """
SELECT survey_id, population, outcome, stratifier, CAST(code AS INTEGER) AS code,
       CAST(round_even(no_raw / 1e6, 0) AS BIGINT) AS no_w,
       CAST(round_even(yes_raw / 1e6, 0) AS BIGINT) AS yes_w,
       CAST(round_even((no_raw + yes_raw) / 1e6, 0) AS BIGINT) AS total_w,
       round_even(100.0 * no_raw / (no_raw + yes_raw), 2) AS no_pct_w,
       round_even(100.0 * yes_raw / (no_raw + yes_raw), 2) AS yes_pct_w
FROM cells
"""

CROSSTAB_TOTAL_ROWS_SQL = _CROSSTAB_LONG + """
, t AS (
  SELECT survey_id, population, outcome, stratifier,
         CAST(sum(no_n) AS BIGINT) AS no_n, CAST(sum(yes_n) AS BIGINT) AS yes_n,
         CAST(sum(no_raw) AS BIGINT) AS no_raw, CAST(sum(yes_raw) AS BIGINT) AS yes_raw
  FROM cells GROUP BY ALL
)
SELECT survey_id, population, outcome, stratifier, no_n, yes_n, no_n + yes_n AS total_n,
       round_even(100.0 * yes_n / (no_n + yes_n), 2) AS yes_pct,
       CAST(round_even(no_raw / 1e6, 0) AS BIGINT) AS no_w,
       CAST(round_even(yes_raw / 1e6, 0) AS BIGINT) AS yes_w,
       round_even(100.0 * yes_raw / (no_raw + yes_raw), 2) AS yes_pct_w
FROM t
"""

SMALL_COUNT_FLAGS_SQL = _CROSSTAB_LONG + """
SELECT survey_id, population, outcome, stratifier, CAST(code AS INTEGER) AS code, yes_n,
       CASE WHEN yes_n < 25 THEN '*' WHEN yes_n <= 49 THEN '()' ELSE '' END AS flag
FROM cells
"""

FLAGGED_YES_COUNTS_SQL = _CROSSTAB_LONG + """
, v AS (SELECT *, CAST(round_even(yes_raw / 1e6, 0) AS BIGINT) AS yes_w FROM cells)
SELECT survey_id, population, outcome, stratifier, CAST(code AS INTEGER) AS code,
       CASE WHEN yes_n < 25 THEN CAST(yes_n AS VARCHAR) || '*'
            WHEN yes_n <= 49 THEN '(' || CAST(yes_n AS VARCHAR) || ')'
            ELSE CAST(yes_n AS VARCHAR) END AS yes_n_text,
       CASE WHEN yes_n < 25 THEN CAST(yes_w AS VARCHAR) || '*'
            WHEN yes_n <= 49 THEN '(' || CAST(yes_w AS VARCHAR) || ')'
            ELSE CAST(yes_w AS VARCHAR) END AS yes_w_text
FROM v
"""

WEIGHTED_ANEMIA_BY_REGION_SQL = f"""
WITH wp AS ({WOMEN_ROWS_SQL}),
base AS (SELECT * FROM wp WHERE anemic IS NOT NULL AND region IS NOT NULL),
g AS (
  SELECT survey_id, region,
         CAST(count(*) FILTER (WHERE anemic = 0) AS BIGINT) AS no_n,
         CAST(count(*) FILTER (WHERE anemic = 1) AS BIGINT) AS yes_n,
         CAST(COALESCE(sum(raw_weight) FILTER (WHERE anemic = 0), 0) AS BIGINT) AS no_raw_w,
         CAST(COALESCE(sum(raw_weight) FILTER (WHERE anemic = 1), 0) AS BIGINT) AS yes_raw_w
  FROM base GROUP BY GROUPING SETS ((survey_id, region), (survey_id))
)
SELECT survey_id, CAST(region AS INTEGER) AS region, no_n, yes_n, no_raw_w, yes_raw_w,
       round_even(100.0 * yes_raw_w / (no_raw_w + yes_raw_w), 2) AS yes_pct_w
FROM g
"""

OUTCOME_VALID_COUNTS_SQL = f"""
WITH wp AS ({WOMEN_ROWS_SQL}), cp AS ({CHILDREN_ROWS_SQL})
SELECT survey_id, 'women' AS population, o AS outcome,
       CAST(count(*) AS BIGINT) AS n_population,
       CAST(count(CASE o WHEN 'anemic' THEN anemic WHEN 'pregterm' THEN pregterm
                         ELSE hypertension END) AS BIGINT) AS n_valid
FROM wp, (VALUES ('anemic'), ('pregterm'), ('hypertension')) t(o)
GROUP BY survey_id, o
UNION ALL
SELECT survey_id, 'children', o, CAST(count(*) AS BIGINT),
       CAST(count(CASE o WHEN 'anemic' THEN anemic WHEN 'cough' THEN cough
                         ELSE low_birthweight END) AS BIGINT)
FROM cp, (VALUES ('anemic'), ('cough'), ('low_birthweight')) t(o)
GROUP BY survey_id, o
"""

MODEL_COMPLETE_CASES_SQL = f"""
WITH wp AS ({WOMEN_ROWS_SQL}), cp AS ({CHILDREN_ROWS_SQL}),
wx AS (SELECT *, dirtyfuel IS NOT NULL AND elec IS NOT NULL AND outsidecook IS NOT NULL
         AND smoking_frequent IS NOT NULL AND wealth_factor IS NOT NULL
         AND male_head IS NOT NULL AND urban IS NOT NULL AND age IS NOT NULL AS px FROM wp),
cx AS (SELECT *, dirtyfuel IS NOT NULL AND elec IS NOT NULL AND outsidecook IS NOT NULL
         AND smoking_frequent IS NOT NULL AND wealth_factor IS NOT NULL
         AND male_head IS NOT NULL AND urban IS NOT NULL AND male IS NOT NULL AS px FROM cp)
SELECT survey_id, 'women' AS population, o AS outcome, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE px AND (CASE o WHEN 'anemic' THEN anemic
            WHEN 'pregterm' THEN pregterm ELSE hypertension END) IS NOT NULL) AS BIGINT)
         AS n_complete
FROM wx, (VALUES ('anemic'), ('pregterm'), ('hypertension')) t(o)
GROUP BY survey_id, o
UNION ALL
SELECT survey_id, 'children', o, CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE px AND (o = 'low_birthweight' OR age IS NOT NULL)
            AND (CASE o WHEN 'anemic' THEN anemic WHEN 'cough' THEN cough
                 ELSE low_birthweight END) IS NOT NULL) AS BIGINT)
FROM cx, (VALUES ('anemic'), ('cough'), ('low_birthweight')) t(o)
GROUP BY survey_id, o
"""

STRATUM_DESIGN_SQL = f"""
WITH wp AS ({WOMEN_ROWS_SQL}), cp AS ({CHILDREN_ROWS_SQL}),
rows AS (
  SELECT survey_id, 'women' AS population, strata, cluster, raw_weight FROM wp
  UNION ALL
  SELECT survey_id, 'children', strata, cluster, raw_weight FROM cp
),
s AS (
  SELECT survey_id, population, strata,
         CAST(count(DISTINCT cluster) AS BIGINT) AS n_psu, CAST(count(*) AS BIGINT) AS n_rows,
         CAST(sum(raw_weight) AS BIGINT) / 1e6 AS weight_total
  FROM rows WHERE strata IS NOT NULL AND cluster IS NOT NULL
  GROUP BY ALL
)
SELECT survey_id, population, CAST(strata AS INTEGER) AS strata, n_psu, n_rows, weight_total,
       CAST(sum(n_psu) OVER (PARTITION BY survey_id, population)
            - count(*) OVER (PARTITION BY survey_id, population) AS BIGINT) AS design_df
FROM s
"""

OUTCOME_WEIGHT_TOTALS_SQL = f"""
WITH wp AS ({WOMEN_ROWS_SQL}), cp AS ({CHILDREN_ROWS_SQL})
SELECT survey_id, 'women' AS population, o AS outcome, 'v005' AS weight_var,
       COALESCE(CAST(sum(raw_weight) FILTER (WHERE (CASE o WHEN 'anemic' THEN anemic
            WHEN 'pregterm' THEN pregterm ELSE hypertension END) IS NOT NULL) AS BIGINT), 0)
         / 1e6 AS n_weighted
FROM wp, (VALUES ('anemic'), ('pregterm'), ('hypertension')) t(o)
GROUP BY survey_id, o
UNION ALL
SELECT c.survey_id, 'children', o,
       CASE WHEN o = 'anemic' AND r.weight_var = 'hv028' THEN 'hv028' ELSE 'hv005' END,
       COALESCE(CAST(sum(CASE o WHEN 'anemic' THEN anemia_weight ELSE raw_weight END)
            FILTER (WHERE (CASE o WHEN 'anemic' THEN anemic WHEN 'cough' THEN cough
                 ELSE low_birthweight END) IS NOT NULL) AS BIGINT), 0) / 1e6
FROM cp c LEFT JOIN survey_registry r ON c.survey_id = r.survey_id,
     (VALUES ('anemic'), ('cough'), ('low_birthweight')) t(o)
GROUP BY c.survey_id, o, r.weight_var
"""

SOLID_FUEL_ANEMIA_ODDS_RATIO_SQL = f"""
WITH wp AS ({WOMEN_ROWS_SQL}),
r AS (SELECT survey_id, strata, cluster, anemic AS y, dirtyfuel AS x,
             raw_weight / 1e6 AS w
      FROM wp WHERE anemic IS NOT NULL AND dirtyfuel IS NOT NULL),
s AS (
  SELECT survey_id, count(*) AS n,
         sum(w) FILTER (WHERE y = 1 AND x = 1) AS s11, sum(w) FILTER (WHERE y = 0 AND x = 1) AS s01,
         sum(w) FILTER (WHERE y = 1 AND x = 0) AS s10, sum(w) FILTER (WHERE y = 0 AND x = 0) AS s00
  FROM r GROUP BY survey_id
  HAVING s11 > 0 AND s01 > 0 AND s10 > 0 AND s00 > 0
),
z AS (
  SELECT r.survey_id, strata, cluster,
         sum((2 * x - 1) * w * (y / CASE WHEN x = 1 THEN s11 ELSE s10 END
                                - (1 - y) / CASE WHEN x = 1 THEN s01 ELSE s00 END)) AS z
  FROM r JOIN s USING (survey_id) GROUP BY ALL
),
h AS (
  SELECT survey_id, strata, count(*) AS n_h,
         CASE WHEN count(*) > 1 THEN count(*) * var_samp(z) ELSE sum(z * z) END AS v
  FROM z GROUP BY ALL
),
t AS (SELECT survey_id, sum(v) AS v, sum(n_h) AS psus, count(*) AS n_strata FROM h GROUP BY ALL)
SELECT s.survey_id, CAST(n AS BIGINT) AS n, ln(s11 / s01) - ln(s10 / s00) AS log_or,
       sqrt(v) AS se, CAST(psus - n_strata - 1 AS BIGINT) AS df
FROM s JOIN t USING (survey_id)
"""

SAMPLE_FUNNEL_SQL = """
WITH m AS (SELECT survey_id, count(*) AS s1, count(*) FILTER (WHERE hv103 = 1) AS s2
           FROM members GROUP BY survey_id),
d AS (SELECT * FROM members WHERE hv103 = 1),
k AS (SELECT * FROM children WHERE b16 IS NOT NULL AND b16 >= 1),
s3 AS (SELECT survey_id, count(*) AS s3 FROM k GROUP BY survey_id),
s45 AS (SELECT d.survey_id, count(*) AS s4, count(*) FILTER (WHERE k.b19 < 60) AS s5
        FROM d LEFT JOIN k ON d.survey_id = k.survey_id AND d.hv001 = k.v001
                          AND d.hv002 = k.v002 AND d.hvidx = k.b16
        GROUP BY d.survey_id),
s8 AS (SELECT d.survey_id, count(*) AS s8
       FROM d JOIN women w ON d.survey_id = w.survey_id AND d.hv001 = w.v001
                          AND d.hv002 = w.v002 AND d.hvidx = w.v003
       GROUP BY d.survey_id),
a AS (SELECT m.survey_id, s1, s2, COALESCE(s3, 0) AS s3, COALESCE(s4, 0) AS s4,
             COALESCE(s5, 0) AS s5, COALESCE(s8, 0) AS s8
      FROM m LEFT JOIN s3 USING (survey_id) LEFT JOIN s45 USING (survey_id)
             LEFT JOIN s8 USING (survey_id))
SELECT survey_id, CAST(step_order AS INTEGER) AS step_order, population, step,
       CAST(n AS BIGINT) AS n
FROM (
  SELECT survey_id, 1 AS step_order, 'Both' AS population, 'PR loaded' AS step, s1 AS n FROM a
  UNION ALL SELECT survey_id, 2, 'Children', 'De facto filter', s2 FROM a
  UNION ALL SELECT survey_id, 3, 'Children', 'KR filter', s3 FROM a
  UNION ALL SELECT survey_id, 4, 'Children', 'Left join PR + KR', s4 FROM a
  UNION ALL SELECT survey_id, 5, 'Children', 'Age filter', s5 FROM a
  UNION ALL SELECT survey_id, 6, 'Children', 'Final analysis sample', s5 FROM a
  UNION ALL SELECT survey_id, 7, 'Women', 'De facto filter', s2 FROM a
  UNION ALL SELECT survey_id, 8, 'Women', 'Inner join PR + IR', s8 FROM a
  UNION ALL SELECT survey_id, 9, 'Women', 'Final analysis sample', s8 FROM a
) f
"""

# ----------------------------------------------------------------------------
# Indicator series
# ----------------------------------------------------------------------------

COUNTRY_SERIES_SQL = """
SELECT Dim1, CAST(Period AS INTEGER) AS Period, CAST(FactValueNumeric AS DOUBLE) AS value
FROM fuel_indicators WHERE Location = 'Kemaruna'
"""

AFRICA_REGION_SERIES_SQL = """
SELECT Location, CAST(Period AS INTEGER) AS Period, CAST(FactValueNumeric AS DOUBLE) AS value
FROM fuel_indicators WHERE Dim1 = 'Total' AND ParentLocationCode = 'AFR'
"""

WORLD_SERIES_SQL = """
SELECT ParentLocationCode, Location, CAST(Period AS INTEGER) AS Period,
       CAST(FactValueNumeric AS DOUBLE) AS value
FROM fuel_indicators WHERE Dim1 = 'Total'
"""

# Stacked report: every level (labelled or present) of each stratifier, then
# a Total row, for blocks where both outcome values occur.
CROSSTAB_REPORT_SQL = _CROSSTAB_LONG + """
, sv AS (
  SELECT * FROM (VALUES ('women', 'region', 'v024'), ('women', 'wealth', 'hv270'),
                        ('children', 'region', 'hv024'), ('children', 'wealth', 'hv270'))
    t(population, stratifier, variable)
),
lab AS (SELECT DISTINCT survey_id, variable, code, label FROM value_labels),
present AS (
  SELECT DISTINCT survey_id, 'women' AS population, 'region' AS stratifier, region AS code
  FROM wp WHERE region IS NOT NULL
  UNION SELECT DISTINCT survey_id, 'women', 'wealth', wealth FROM wp WHERE wealth IS NOT NULL
  UNION SELECT DISTINCT survey_id, 'children', 'region', region FROM cp WHERE region IS NOT NULL
  UNION SELECT DISTINCT survey_id, 'children', 'wealth', wealth FROM cp WHERE wealth IS NOT NULL
),
labelled AS (
  SELECT l.survey_id, sv.population, sv.stratifier, l.code
  FROM lab l JOIN sv ON l.variable = sv.variable
),
levels AS (
  SELECT c.survey_id, c.population, c.stratifier, c.code,
         COALESCE(l.label, CAST(c.code AS VARCHAR)) AS label
  FROM (SELECT * FROM present UNION SELECT * FROM labelled) c
  JOIN sv ON c.population = sv.population AND c.stratifier = sv.stratifier
  LEFT JOIN lab l ON l.survey_id = c.survey_id AND l.variable = sv.variable AND l.code = c.code
),
blocks AS (
  SELECT survey_id, population, outcome, stratifier FROM cells GROUP BY ALL
  HAVING sum(no_n) > 0 AND sum(yes_n) > 0
),
body AS (
  SELECT b.survey_id, b.population, b.outcome, b.stratifier, v.label,
         CAST(row_number() OVER (PARTITION BY b.survey_id, b.population, b.outcome,
                                 b.stratifier ORDER BY v.code) AS INTEGER) AS level_order,
         COALESCE(c.no_n, 0) AS no_n, COALESCE(c.yes_n, 0) AS yes_n,
         COALESCE(c.no_raw, 0) AS no_raw, COALESCE(c.yes_raw, 0) AS yes_raw
  FROM blocks b
  JOIN levels v ON b.survey_id = v.survey_id AND b.population = v.population
               AND b.stratifier = v.stratifier
  LEFT JOIN cells c ON c.survey_id = b.survey_id AND c.population = b.population
                   AND c.outcome = b.outcome AND c.stratifier = b.stratifier AND c.code = v.code
),
total AS (
  SELECT survey_id, population, outcome, stratifier, 'Total' AS label,
         CAST(count(*) + 1 AS INTEGER) AS level_order,
         sum(no_n) AS no_n, sum(yes_n) AS yes_n, sum(no_raw) AS no_raw, sum(yes_raw) AS yes_raw
  FROM body GROUP BY ALL
),
alls AS (
  SELECT survey_id, population, outcome, stratifier, label, level_order,
         CAST(no_n AS BIGINT) AS no_n, CAST(yes_n AS BIGINT) AS yes_n,
         CAST(no_raw AS BIGINT) AS no_raw, CAST(yes_raw AS BIGINT) AS yes_raw
  FROM (SELECT * FROM body UNION ALL SELECT * FROM total) u
),
v AS (
  SELECT *, CAST(round_even(yes_raw / 1e6, 0) AS BIGINT) AS yes_w,
         CASE WHEN yes_n < 25 THEN '*' WHEN yes_n <= 49 THEN '()' ELSE '' END AS flag
  FROM alls
)
SELECT survey_id, population, outcome, stratifier AS Stratifier, label AS Variable, level_order,
       no_n AS No_N_unwtd,
       round_even(100.0 * no_n / NULLIF(no_n + yes_n, 0), 2) AS No_Pct_unwtd,
       CASE flag WHEN '*' THEN CAST(yes_n AS VARCHAR) || '*'
                 WHEN '()' THEN '(' || CAST(yes_n AS VARCHAR) || ')'
                 ELSE CAST(yes_n AS VARCHAR) END AS Yes_N_unwtd,
       round_even(100.0 * yes_n / NULLIF(no_n + yes_n, 0), 2) AS Yes_Pct_unwtd,
       CAST(round_even(no_raw / 1e6, 0) AS BIGINT) AS No_N_wtd,
       round_even(100.0 * no_raw / NULLIF(no_raw + yes_raw, 0), 2) AS No_Pct_wtd,
       CASE flag WHEN '*' THEN CAST(yes_w AS VARCHAR) || '*'
                 WHEN '()' THEN '(' || CAST(yes_w AS VARCHAR) || ')'
                 ELSE CAST(yes_w AS VARCHAR) END AS Yes_N_wtd,
       round_even(100.0 * yes_raw / NULLIF(no_raw + yes_raw, 0), 2) AS Yes_Pct_wtd,
       no_n + yes_n AS Total_N_unwtd,
       CAST(round_even((no_raw + yes_raw) / 1e6, 0) AS BIGINT) AS Total_N_wtd
FROM v
"""

# Predictor correlations per survey and population on rows complete for all
# predictors; wealth enters as its level position with richest first.
_PREDICTOR_ROWS = f"""
WITH wp AS ({WOMEN_ROWS_SQL}), cp AS ({CHILDREN_ROWS_SQL}),
wl AS (
  SELECT survey_id, code, label,
         row_number() OVER (PARTITION BY survey_id
                            ORDER BY CASE WHEN label = 'richest' THEN 0 ELSE 1 END, code) AS lvl
  FROM (SELECT DISTINCT survey_id, code, label FROM value_labels WHERE variable = 'hv270') t
),
rows0 AS (
  SELECT p.survey_id, 'women' AS population, dirtyfuel, elec, outsidecook, smoking_frequent,
         wl.lvl AS wealth_factor, male_head, urban, CAST(NULL AS INTEGER) AS male,
         CAST(age AS DOUBLE) AS age
  FROM wp p LEFT JOIN wl ON p.survey_id = wl.survey_id AND p.wealth = wl.code
  WHERE dirtyfuel IS NOT NULL AND elec IS NOT NULL AND outsidecook IS NOT NULL
    AND smoking_frequent IS NOT NULL AND wl.lvl IS NOT NULL AND male_head IS NOT NULL
    AND urban IS NOT NULL AND age IS NOT NULL
  UNION ALL
  SELECT p.survey_id, 'children', dirtyfuel, elec, outsidecook, smoking_frequent,
         wl.lvl, male_head, urban, male, age
  FROM cp p LEFT JOIN wl ON p.survey_id = wl.survey_id AND p.wealth = wl.code
  WHERE dirtyfuel IS NOT NULL AND elec IS NOT NULL AND outsidecook IS NOT NULL
    AND smoking_frequent IS NOT NULL AND wl.lvl IS NOT NULL AND male_head IS NOT NULL
    AND urban IS NOT NULL AND male IS NOT NULL AND age IS NOT NULL
),
rows AS (SELECT *, row_number() OVER () AS rid FROM rows0),
vars AS (
  SELECT * FROM (VALUES ('dirtyfuel', 1), ('elec', 2), ('outsidecook', 3),
                        ('smoking_frequent', 4), ('wealth_factor', 5), ('male_head', 6),
                        ('urban', 7), ('male', 8), ('age', 9)) t(name, pos)
),
long AS (
  SELECT r.survey_id, r.population, r.rid, v.name, v.pos,
         CAST(CASE v.name WHEN 'dirtyfuel' THEN dirtyfuel WHEN 'elec' THEN elec
              WHEN 'outsidecook' THEN outsidecook WHEN 'smoking_frequent' THEN smoking_frequent
              WHEN 'wealth_factor' THEN wealth_factor WHEN 'male_head' THEN male_head
              WHEN 'urban' THEN urban WHEN 'male' THEN male ELSE age END AS DOUBLE) AS val
  FROM rows r, vars v
  WHERE NOT (r.population = 'women' AND v.name = 'male')
)
"""

PREDICTOR_CORRELATIONS_SQL = _PREDICTOR_ROWS + """
, n AS (SELECT survey_id, population, count(*) AS n FROM rows GROUP BY ALL),
pairs AS (
  SELECT a.survey_id, a.population, a.name AS var1, b.name AS var2,
         covar_samp(a.val, b.val) AS cv, stddev_samp(a.val) AS sa, stddev_samp(b.val) AS sb
  FROM long a JOIN long b ON a.rid = b.rid
  GROUP BY ALL
)
SELECT p.survey_id, p.population, var1, var2,
       round_even(CASE WHEN sa > 0 AND sb > 0 THEN cv / (sa * sb) END, 3) AS r,
       CAST(n.n AS BIGINT) AS n
FROM pairs p JOIN n USING (survey_id, population)
"""

COLLINEAR_PREDICTOR_PAIRS_SQL = _PREDICTOR_ROWS + """
, pairs AS (
  SELECT a.survey_id, a.population, a.name AS var1, b.name AS var2,
         round_even(CASE WHEN stddev_samp(a.val) > 0 AND stddev_samp(b.val) > 0
                         THEN covar_samp(a.val, b.val) / (stddev_samp(a.val) * stddev_samp(b.val))
                    END, 3) AS r
  FROM long a JOIN long b ON a.rid = b.rid AND a.pos < b.pos
  GROUP BY ALL
)
SELECT survey_id, population, var1, var2, r FROM pairs WHERE abs(r) >= 0.5
"""

# The same report with residence (both populations) and child sex (children)
# as further stratifiers; their labels come from the 1/2 codes of the
# codebook, mapped to the 1/0 indicator codes.
CROSSTAB_EXTRA_STRATIFIERS_SQL = f"""
WITH wp AS ({WOMEN_ROWS_SQL}), cp AS ({CHILDREN_ROWS_SQL}),
long AS (
  SELECT survey_id, 'women' AS population, o.outcome, s.stratifier,
         CASE s.stratifier WHEN 'region' THEN region WHEN 'wealth' THEN wealth
                           ELSE urban END AS code,
         CASE o.outcome WHEN 'anemic' THEN anemic WHEN 'pregterm' THEN pregterm
                        ELSE hypertension END AS y,
         raw_weight AS w
  FROM wp,
       (VALUES ('anemic'), ('pregterm'), ('hypertension')) o(outcome),
       (VALUES ('region'), ('wealth'), ('urban')) s(stratifier)
  UNION ALL
  SELECT survey_id, 'children' AS population, o.outcome, s.stratifier,
         CASE s.stratifier WHEN 'region' THEN region WHEN 'wealth' THEN wealth
                           WHEN 'urban' THEN urban ELSE male END AS code,
         CASE o.outcome WHEN 'anemic' THEN anemic WHEN 'cough' THEN cough
                        ELSE low_birthweight END AS y,
         CASE o.outcome WHEN 'anemic' THEN anemia_weight ELSE raw_weight END AS w
  FROM cp,
       (VALUES ('anemic'), ('cough'), ('low_birthweight')) o(outcome),
       (VALUES ('region'), ('wealth'), ('urban'), ('male')) s(stratifier)
),
cells AS (
  SELECT survey_id, population, outcome, stratifier, code,
         CAST(count(*) FILTER (WHERE y = 0) AS BIGINT) AS no_n,
         CAST(count(*) FILTER (WHERE y = 1) AS BIGINT) AS yes_n,
         CAST(COALESCE(sum(w) FILTER (WHERE y = 0), 0) AS BIGINT) AS no_raw,
         CAST(COALESCE(sum(w) FILTER (WHERE y = 1), 0) AS BIGINT) AS yes_raw
  FROM long WHERE y IS NOT NULL AND code IS NOT NULL
  GROUP BY ALL
),
sv AS (
  SELECT * FROM (VALUES ('women', 'region', 'v024', false), ('women', 'wealth', 'hv270', false),
                        ('women', 'urban', 'v025', true),
                        ('children', 'region', 'hv024', false),
                        ('children', 'wealth', 'hv270', false),
                        ('children', 'urban', 'hv025', true),
                        ('children', 'male', 'hv104', true))
    t(population, stratifier, variable, mapped)
),
lab AS (
  SELECT DISTINCT l.survey_id, sv.population, sv.stratifier,
         CASE WHEN NOT sv.mapped THEN l.code WHEN l.code = 1 THEN 1 WHEN l.code = 2 THEN 0 END
           AS code,
         l.label
  FROM value_labels l JOIN sv ON l.variable = sv.variable
),
present AS (
  SELECT DISTINCT survey_id, population, stratifier, code FROM long WHERE code IS NOT NULL
),
levels AS (
  SELECT c.survey_id, c.population, c.stratifier, c.code,
         COALESCE(l.label, CAST(c.code AS VARCHAR)) AS label
  FROM (SELECT * FROM present
        UNION SELECT survey_id, population, stratifier, code FROM lab WHERE code IS NOT NULL) c
  LEFT JOIN lab l ON l.survey_id = c.survey_id AND l.population = c.population
                 AND l.stratifier = c.stratifier AND l.code = c.code
),
blocks AS (
  SELECT survey_id, population, outcome, stratifier FROM cells GROUP BY ALL
  HAVING sum(no_n) > 0 AND sum(yes_n) > 0
),
body AS (
  SELECT b.survey_id, b.population, b.outcome, b.stratifier, v.label,
         CAST(row_number() OVER (PARTITION BY b.survey_id, b.population, b.outcome,
                                 b.stratifier ORDER BY v.code) AS INTEGER) AS level_order,
         COALESCE(c.no_n, 0) AS no_n, COALESCE(c.yes_n, 0) AS yes_n,
         COALESCE(c.no_raw, 0) AS no_raw, COALESCE(c.yes_raw, 0) AS yes_raw
  FROM blocks b
  JOIN levels v ON b.survey_id = v.survey_id AND b.population = v.population
               AND b.stratifier = v.stratifier
  LEFT JOIN cells c ON c.survey_id = b.survey_id AND c.population = b.population
                   AND c.outcome = b.outcome AND c.stratifier = b.stratifier AND c.code = v.code
),
total AS (
  SELECT survey_id, population, outcome, stratifier, 'Total' AS label,
         CAST(count(*) + 1 AS INTEGER) AS level_order,
         sum(no_n) AS no_n, sum(yes_n) AS yes_n, sum(no_raw) AS no_raw, sum(yes_raw) AS yes_raw
  FROM body GROUP BY ALL
),
v AS (
  SELECT survey_id, population, outcome, stratifier, label, level_order,
         CAST(no_n AS BIGINT) AS no_n, CAST(yes_n AS BIGINT) AS yes_n,
         CAST(no_raw AS BIGINT) AS no_raw, CAST(yes_raw AS BIGINT) AS yes_raw,
         CAST(round_even(yes_raw / 1e6, 0) AS BIGINT) AS yes_w,
         CASE WHEN yes_n < 25 THEN '*' WHEN yes_n <= 49 THEN '()' ELSE '' END AS flag
  FROM (SELECT * FROM body UNION ALL SELECT * FROM total) u
)
SELECT survey_id, population, outcome, stratifier AS Stratifier, label AS Variable, level_order,
       no_n AS No_N_unwtd,
       CASE flag WHEN '*' THEN CAST(yes_n AS VARCHAR) || '*'
                 WHEN '()' THEN '(' || CAST(yes_n AS VARCHAR) || ')'
                 ELSE CAST(yes_n AS VARCHAR) END AS Yes_N_unwtd,
       round_even(100.0 * yes_n / NULLIF(no_n + yes_n, 0), 2) AS Yes_Pct_unwtd,
       CASE flag WHEN '*' THEN CAST(yes_w AS VARCHAR) || '*'
                 WHEN '()' THEN '(' || CAST(yes_w AS VARCHAR) || ')'
                 ELSE CAST(yes_w AS VARCHAR) END AS Yes_N_wtd,
       round_even(100.0 * yes_raw / NULLIF(no_raw + yes_raw, 0), 2) AS Yes_Pct_wtd,
       no_n + yes_n AS Total_N_unwtd,
       CAST(round_even((no_raw + yes_raw) / 1e6, 0) AS BIGINT) AS Total_N_wtd
FROM v
"""

# Each variable spec of the default study per registry survey: its source
# column (the registry's for hypertension) and whether that column has a
# non-NULL value among the survey's rows of the record table holding it.
SPEC_SOURCE_STATUS_SQL = """
WITH specs AS (
  SELECT * FROM (VALUES
    ('women', 'anemic', 'v457'), ('women', 'pregterm', 'v228'),
    ('women', 'hypertension', NULL), ('women', 'dirtyfuel', 'hv226'),
    ('women', 'elec', 'v119'), ('women', 'outsidecook', 'hv241'),
    ('women', 'smoking_frequent', 'hv252'), ('women', 'wealth_factor', 'hv270'),
    ('women', 'male_head', 'v151'), ('women', 'urban', 'v025'), ('women', 'age', 'v012'),
    ('women', 'age_group', 'v012'), ('women', 'region', 'v024'), ('women', 'wealth', 'hv270'),
    ('children', 'anemic', 'hc57'), ('children', 'cough', 'h31'),
    ('children', 'low_birthweight', 'm19'), ('children', 'dirtyfuel', 'hv226'),
    ('children', 'elec', 'hv206'), ('children', 'outsidecook', 'hv241'),
    ('children', 'smoking_frequent', 'hv252'), ('children', 'wealth_factor', 'hv270'),
    ('children', 'male_head', 'hv219'), ('children', 'urban', 'hv025'),
    ('children', 'male', 'hv104'), ('children', 'age', 'b19'), ('children', 'age_group', 'b19'),
    ('children', 'region', 'hv024'), ('children', 'wealth', 'hv270')
  ) t(population, variable, source)
),
filled AS (
  SELECT survey_id, col, n FROM (
    UNPIVOT (SELECT survey_id, count(v457) AS v457, count(v228) AS v228,
                    count(s1110a) AS s1110a, count(chd02) AS chd02, count(v119) AS v119,
                    count(v151) AS v151, count(v025) AS v025, count(v012) AS v012,
                    count(v024) AS v024
             FROM women GROUP BY survey_id)
    ON COLUMNS(* EXCLUDE survey_id) INTO NAME col VALUE n)
  UNION ALL
  SELECT survey_id, col, n FROM (
    UNPIVOT (SELECT survey_id, count(hv226) AS hv226, count(hv241) AS hv241,
                    count(hv252) AS hv252, count(hv270) AS hv270, count(hc57) AS hc57,
                    count(hv206) AS hv206, count(hv219) AS hv219, count(hv025) AS hv025,
                    count(hv104) AS hv104, count(hv024) AS hv024
             FROM members GROUP BY survey_id)
    ON COLUMNS(* EXCLUDE survey_id) INTO NAME col VALUE n)
  UNION ALL
  SELECT survey_id, col, n FROM (
    UNPIVOT (SELECT survey_id, count(h31) AS h31, count(m19) AS m19, count(b19) AS b19
             FROM children GROUP BY survey_id)
    ON COLUMNS(* EXCLUDE survey_id) INTO NAME col VALUE n)
),
per_survey AS (
  SELECT r.survey_id, s.population, s.variable,
         CASE WHEN s.variable = 'hypertension' AND s.population = 'women'
              THEN r.hypertension_var ELSE s.source END AS source_col
  FROM survey_registry r, specs s
)
SELECT p.survey_id, p.population, p.variable, p.source_col,
       CASE WHEN COALESCE(f.n, 0) > 0 THEN 'ok' ELSE 'missing' END AS status
FROM per_survey p
LEFT JOIN filled f ON f.survey_id = p.survey_id AND f.col = p.source_col
"""
