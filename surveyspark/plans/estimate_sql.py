"""What the jobs on quality, fuels and sampling errors return, as plain SQL for DuckDB."""

from __future__ import annotations

from surveyspark.plans.jobs_sql import CHILDREN_ROWS_SQL, WOMEN_ROWS_SQL

_INDICATORS = f"""
WITH wp AS ({WOMEN_ROWS_SQL}), cp AS ({CHILDREN_ROWS_SQL}),
people AS (
  SELECT survey_id, 'women' AS population, strata, cluster, urban, region, o.indicator,
         CASE o.indicator WHEN 'anemic' THEN anemic WHEN 'pregterm' THEN pregterm
                          WHEN 'hypertension' THEN hypertension ELSE dirtyfuel END AS y,
         raw_weight AS w
  FROM wp, (VALUES ('anemic'), ('pregterm'), ('hypertension'), ('dirtyfuel')) o(indicator)
  UNION ALL
  SELECT survey_id, 'children', strata, cluster, urban, region, o.indicator,
         CASE o.indicator WHEN 'anemic' THEN anemic WHEN 'cough' THEN cough
                          WHEN 'low_birthweight' THEN low_birthweight ELSE dirtyfuel END,
         CASE o.indicator WHEN 'anemic' THEN anemia_weight ELSE raw_weight END
  FROM cp, (VALUES ('anemic'), ('cough'), ('low_birthweight'), ('dirtyfuel')) o(indicator)
)"""

# Variances from the definition: every PSU's total, zero where it has no usable row.
SHARE_STANDARD_ERRORS_SQL = _INDICATORS + """,
usable AS (
  SELECT p.*, d.domain, CASE d.domain WHEN 'urban' THEN urban WHEN 'region' THEN region END AS code
  FROM people p, (VALUES ('total'), ('urban'), ('region')) d(domain)
  WHERE y IS NOT NULL AND w IS NOT NULL
    AND (d.domain = 'total' OR CASE d.domain WHEN 'urban' THEN urban ELSE region END IS NOT NULL)
),
shares AS (
  SELECT survey_id, population, indicator, domain, code, count(*) AS n, sum(w) AS s,
         sum(w * y) / sum(w) AS share, count(DISTINCT (strata, cluster)) AS psus
  FROM usable GROUP BY ALL HAVING sum(w) > 0
),
design AS (SELECT DISTINCT survey_id, population, strata, cluster FROM people),
psu AS (
  SELECT s.survey_id, s.population, s.indicator, s.domain, s.code, d.strata, d.cluster,
         COALESCE(sum(u.w * (u.y - s.share) / s.s), 0) AS z
  FROM shares s JOIN design d ON s.survey_id = d.survey_id AND s.population = d.population
  LEFT JOIN usable u ON u.survey_id = s.survey_id AND u.population = s.population
       AND u.indicator = s.indicator AND u.domain = s.domain AND u.code IS NOT DISTINCT FROM s.code
       AND u.strata = d.strata AND u.cluster = d.cluster
  GROUP BY ALL
),
strata AS (
  SELECT survey_id, population, indicator, domain, code, strata,
         CASE WHEN count(*) > 1 THEN count(*) * var_samp(z) ELSE sum(z * z) END AS v
  FROM psu GROUP BY ALL
),
variance AS (SELECT survey_id, population, indicator, domain, code, sum(v) AS v FROM strata GROUP BY ALL)
SELECT s.survey_id, s.population, s.indicator, s.domain, CAST(s.code AS INTEGER) AS code,
       CAST(n AS BIGINT) AS n, share, CASE WHEN psus > 1 THEN sqrt(v) END AS se,
       CASE WHEN psus > 1 AND share > 0 AND share < 1 THEN sqrt(v) / sqrt(share * (1 - share) / n) END AS deft
FROM shares s JOIN variance v ON s.survey_id = v.survey_id AND s.population = v.population
 AND s.indicator = v.indicator AND s.domain = v.domain AND s.code IS NOT DISTINCT FROM v.code
"""

CHANGE_BETWEEN_SURVEYS_SQL = f"""
WITH e AS (
  SELECT x.*, country, survey_year,
         row_number() OVER (PARTITION BY country, population, indicator ORDER BY survey_year, x.survey_id) AS i
  FROM ({SHARE_STANDARD_ERRORS_SQL}) x JOIN survey_registry USING (survey_id) WHERE domain = 'total'
),
p AS (
  SELECT a.country, a.survey_id AS from_survey, b.survey_id AS to_survey,
         CAST(b.survey_year - a.survey_year AS INTEGER) AS years, a.population, a.indicator,
         a.share AS share_from, b.share AS share_to, b.share - a.share AS change,
         sqrt(a.se * a.se + b.se * b.se) AS se
  FROM e a JOIN e b ON a.country = b.country AND a.population = b.population
       AND a.indicator = b.indicator AND b.i = a.i + 1
)
SELECT *, CASE WHEN se > 0 THEN change / se END AS z,
       CASE WHEN se > 0 THEN abs(change / se) > 1.959963984540054 END AS significant FROM p
"""

QUESTIONABLE_RECORDS_SQL = """
WITH m AS (SELECT *, row_number() OVER (PARTITION BY x) AS copy FROM members x),
w AS (SELECT *, row_number() OVER (PARTITION BY x) AS copy FROM women x),
c AS (SELECT *, row_number() OVER (PARTITION BY x) AS copy FROM children x),
mk AS (SELECT survey_id, hv001, hv002, hvidx FROM m WHERE copy = 1 GROUP BY ALL HAVING count(*) > 1),
wk AS (SELECT survey_id, v001, v002, v003 FROM w WHERE copy = 1 GROUP BY ALL HAVING count(*) > 1),
ck AS (SELECT survey_id, v001, v002, v003, bidx FROM c WHERE copy = 1 GROUP BY ALL HAVING count(*) > 1),
found AS (
  SELECT survey_id, 'members' AS file, 'repeated' AS issue FROM m WHERE copy > 1
  UNION ALL SELECT survey_id, 'women', 'repeated' FROM w WHERE copy > 1
  UNION ALL SELECT survey_id, 'children', 'repeated' FROM c WHERE copy > 1
  UNION ALL SELECT survey_id, 'members', 'conflicting' FROM m SEMI JOIN mk USING (survey_id, hv001, hv002, hvidx)
  UNION ALL SELECT survey_id, 'women', 'conflicting' FROM w SEMI JOIN wk USING (survey_id, v001, v002, v003)
  UNION ALL SELECT survey_id, 'children', 'conflicting' FROM c
            SEMI JOIN ck USING (survey_id, v001, v002, v003, bidx)
  UNION ALL SELECT survey_id, 'women', 'unmatched' FROM women x WHERE NOT EXISTS (
    SELECT 1 FROM members y WHERE x.survey_id = y.survey_id AND v001 = hv001 AND v002 = hv002 AND v003 = hvidx)
  UNION ALL SELECT survey_id, 'children', 'unmatched' FROM children x WHERE b16 >= 1 AND NOT EXISTS (
    SELECT 1 FROM members y WHERE x.survey_id = y.survey_id AND v001 = hv001 AND v002 = hv002 AND b16 = hvidx)
  UNION ALL SELECT survey_id, 'members', 'outside_fieldwork' FROM members JOIN survey_registry USING (survey_id)
            WHERE interviewed_at < fieldwork_start OR interviewed_at > fieldwork_end
  UNION ALL SELECT survey_id, 'women', 'outside_fieldwork' FROM women JOIN survey_registry USING (survey_id)
            WHERE interviewed_at < fieldwork_start OR interviewed_at > fieldwork_end
)
SELECT survey_id, file, issue, CAST(count(*) AS BIGINT) AS n_rows FROM found GROUP BY ALL
"""

FUEL_SHARES_SQL = """
WITH rows AS (
  SELECT survey_id, s.stratifier, s.variable, hv226 AS fuel_code, hv005 AS w,
         CASE s.stratifier WHEN 'region' THEN hv024 WHEN 'urban' THEN hv025 ELSE hv270 END AS code
  FROM members, (VALUES ('region', 'hv024'), ('urban', 'hv025'), ('wealth', 'hv270')) s(stratifier, variable)
  WHERE hv103 = 1 AND hv226 IS NOT NULL
),
g AS (
  SELECT survey_id, stratifier, variable, code, fuel_code, count(*) AS n, sum(w) AS w FROM rows
  WHERE code IS NOT NULL
  GROUP BY GROUPING SETS ((survey_id, stratifier, variable, code, fuel_code),
                          (survey_id, stratifier, variable, fuel_code))
),
lab AS (SELECT DISTINCT survey_id, variable, code, label FROM value_labels)
SELECT g.survey_id, stratifier, CAST(g.code AS INTEGER) AS code,
       COALESCE(a.label, CAST(g.code AS VARCHAR), 'Total') AS level, CAST(fuel_code AS INTEGER) AS fuel_code,
       COALESCE(b.label, CAST(fuel_code AS VARCHAR)) AS fuel,
       CASE WHEN fuel_code IN (1, 2, 3, 4, 12) THEN 'clean' WHEN fuel_code BETWEEN 5 AND 11 THEN 'dirty'
            ELSE 'excluded' END AS fuel_class,
       CAST(n AS BIGINT) AS n,
       100.0 * n / sum(n) OVER (PARTITION BY g.survey_id, stratifier, g.code) AS pct,
       100.0 * w / NULLIF(sum(w) OVER (PARTITION BY g.survey_id, stratifier, g.code), 0) AS pct_w
FROM g LEFT JOIN lab a ON a.survey_id = g.survey_id AND a.variable = g.variable AND a.code = g.code
LEFT JOIN lab b ON b.survey_id = g.survey_id AND b.variable = 'hv226' AND b.code = g.fuel_code
"""

NATIONAL_CLEAN_FUEL_COMPARISON_SQL = """
WITH s AS (
  SELECT survey_id, d.Dim1, 100.0 * COALESCE(sum(hv005) FILTER (hv226 <= 4 OR hv226 = 12), 0) / sum(hv005) AS survey_pct
  FROM members, (VALUES ('Total', 0), ('Urban', 1), ('Rural', 2)) d(Dim1, residence)
  WHERE hv103 = 1 AND hv226 BETWEEN 1 AND 12 AND d.residence IN (0, hv025)
  GROUP BY ALL HAVING sum(hv005) > 0
),
f AS (SELECT DISTINCT Location, Period, Dim1, FactValueNumeric AS national_pct,
             FactValueNumericLow AS national_low, FactValueNumericHigh AS national_high FROM fuel_indicators)
SELECT s.survey_id, country, CAST(survey_year AS INTEGER) AS survey_year, s.Dim1, survey_pct, national_pct,
       national_low, national_high, survey_pct - national_pct AS difference,
       survey_pct >= national_low AND survey_pct <= national_high AS within
FROM s JOIN survey_registry r USING (survey_id)
LEFT JOIN f ON f.Location = country AND f.Period = survey_year AND f.Dim1 = s.Dim1
"""

# Ranks, influences and PSU totals row by row, from the definition.
CONCENTRATION_OVER_WEALTH_SQL = _INDICATORS.replace("urban, region,", "wealth,") + """,
usable AS (SELECT * FROM people WHERE y IS NOT NULL AND w IS NOT NULL AND wealth IS NOT NULL),
levels AS (
  SELECT a.survey_id, a.population, a.indicator, a.wealth,
         sum(CASE WHEN b.wealth < a.wealth THEN b.w WHEN b.wealth = a.wealth THEN b.w / 2.0 ELSE 0 END)
           / sum(b.w) AS r,
         sum(CASE WHEN b.wealth > a.wealth THEN b.w * b.y WHEN b.wealth = a.wealth THEN b.w * b.y / 2.0 ELSE 0 END)
           / sum(b.w * b.y) AS q
  FROM (SELECT DISTINCT survey_id, population, indicator, wealth FROM usable) a
  JOIN usable b USING (survey_id, population, indicator)
  GROUP BY ALL HAVING sum(b.w * b.y) > 0
),
ranked AS (SELECT * FROM usable JOIN levels USING (survey_id, population, indicator, wealth)),
shares AS (
  SELECT survey_id, population, indicator, count(*) AS n, sum(w) AS s, sum(w * y) / sum(w) AS share,
         sum(r * w * y) / sum(w * y) AS a, count(DISTINCT (strata, cluster)) AS psus
  FROM ranked GROUP BY ALL
),
design AS (SELECT DISTINCT survey_id, population, strata, cluster FROM people),
psu AS (
  SELECT s.survey_id, s.population, s.indicator, d.strata, d.cluster,
         COALESCE(sum(2 * w / s.s * (y * (r - a) / share + q - a)), 0) AS z
  FROM shares s JOIN design d ON s.survey_id = d.survey_id AND s.population = d.population
  LEFT JOIN ranked u ON u.survey_id = s.survey_id AND u.population = s.population
       AND u.indicator = s.indicator AND u.strata = d.strata AND u.cluster = d.cluster
  GROUP BY ALL
),
strata AS (
  SELECT survey_id, population, indicator, strata,
         CASE WHEN count(*) > 1 THEN count(*) * var_samp(z) ELSE sum(z * z) END AS v
  FROM psu GROUP BY ALL
),
variance AS (SELECT survey_id, population, indicator, sum(v) AS v FROM strata GROUP BY ALL)
SELECT survey_id, population, indicator, CAST(n AS BIGINT) AS n, share, 2 * a - 1 AS concentration,
       4 * share * (2 * a - 1) AS erreygers, CASE WHEN psus > 1 THEN sqrt(v) END AS se
FROM shares JOIN variance USING (survey_id, population, indicator)
"""

_MODEL_ROWS = f"""
WITH wp AS ({WOMEN_ROWS_SQL}), cp AS ({CHILDREN_ROWS_SQL}),
people AS (
  SELECT survey_id, 'women' AS population, o.outcome, raw_weight AS w, true AS eligible, dirtyfuel, elec,
         CASE o.outcome WHEN 'anemic' THEN anemic WHEN 'pregterm' THEN pregterm ELSE hypertension END AS y,
         outsidecook, smoking_frequent, wealth_factor, male_head, urban, male, CAST(age AS DOUBLE) AS age
  FROM wp, (VALUES ('anemic'), ('pregterm'), ('hypertension')) o(outcome)
  UNION ALL
  SELECT survey_id, 'children', o.outcome, CASE o.outcome WHEN 'anemic' THEN anemia_weight ELSE raw_weight END,
         o.outcome != 'anemic' OR age_group != '<6', dirtyfuel, elec,
         CASE o.outcome WHEN 'anemic' THEN anemic WHEN 'cough' THEN cough ELSE low_birthweight END,
         outsidecook, smoking_frequent, wealth_factor, male_head, urban, male, age
  FROM cp, (VALUES ('anemic'), ('cough'), ('low_birthweight')) o(outcome)
)"""

USED_AND_DROPPED_MEANS_SQL = _MODEL_ROWS + """,
flagged AS (
  SELECT *, COALESCE(y + dirtyfuel + elec + outsidecook + smoking_frequent + male_head + urban + male + age, -1) >= 0
            AND wealth_factor IS NOT NULL AS used
  FROM people WHERE eligible
),
labels AS (SELECT DISTINCT survey_id, population, wealth_factor AS level FROM people WHERE wealth_factor IS NOT NULL),
long AS (
  SELECT survey_id, population, outcome, used, w, variable, NULL AS level,
         CASE variable WHEN 'dirtyfuel' THEN dirtyfuel WHEN 'elec' THEN elec WHEN 'outsidecook' THEN outsidecook
              WHEN 'smoking_frequent' THEN smoking_frequent WHEN 'male_head' THEN male_head WHEN 'urban' THEN urban
              WHEN 'male' THEN male WHEN 'age' THEN age ELSE y END AS x
  FROM flagged, (SELECT unnest(['dirtyfuel', 'elec', 'outsidecook', 'smoking_frequent', 'male_head', 'urban', 'male',
                                'age', 'outcome']) AS variable) v
  WHERE population = 'children' OR variable != 'male'
  UNION ALL
  SELECT survey_id, population, outcome, used, w, 'wealth_factor', level, CAST(wealth_factor = level AS INTEGER)
  FROM flagged JOIN labels USING (survey_id, population)
),
m AS (
  SELECT survey_id, population, outcome, variable, level, used, count(x) AS n,
         CASE WHEN sum(w) FILTER (x IS NOT NULL) > 0 THEN sum(w * x) / sum(w) FILTER (x IS NOT NULL) END AS mean
  FROM long GROUP BY ALL
),
v AS (
  SELECT l.survey_id, l.population, l.outcome, l.variable, l.level, l.used, any_value(n) AS n, any_value(mean) AS mean,
         CASE WHEN any_value(mean) IS NOT NULL
              THEN sum(w * (x - mean) * (x - mean)) / sum(w) FILTER (x IS NOT NULL) END AS v
  FROM long l JOIN m ON l.survey_id = m.survey_id AND l.population = m.population AND l.outcome = m.outcome
   AND l.variable = m.variable AND l.level IS NOT DISTINCT FROM m.level AND l.used = m.used
  GROUP BY ALL
)
SELECT a.survey_id, a.population, a.outcome, CASE a.variable WHEN 'outcome' THEN a.outcome ELSE a.variable END AS variable,
       a.level, CAST(a.n AS BIGINT) AS n_used, CAST(COALESCE(b.n, 0) AS BIGINT) AS n_dropped, a.mean AS mean_used,
       b.mean AS mean_dropped, CASE WHEN a.v + b.v > 1e-20 THEN (b.mean - a.mean) / sqrt((a.v + b.v) / 2) END AS std_diff
FROM (SELECT * FROM v WHERE used) a LEFT JOIN (SELECT * FROM v WHERE NOT used) b
  ON a.survey_id = b.survey_id AND a.population = b.population AND a.outcome = b.outcome
 AND a.variable = b.variable AND a.level IS NOT DISTINCT FROM b.level
"""

MOTHER_AND_CHILD_ANEMIA_SQL = """
WITH pairs AS (
  SELECT m.survey_id, m.hv023 AS strata, m.hv021 AS cluster,
         CASE WHEN hc57 <= 3 THEN 1 WHEN hc57 = 4 THEN 0 END AS y, CASE WHEN v457 <= 3 THEN 1 WHEN v457 = 4 THEN 0 END AS x,
         COALESCE(CASE WHEN r.weight_var = 'hv028' THEN hv028 ELSE hv005 END, 0) AS w,
         CASE WHEN hv226 IN (1, 2, 3, 4, 12) THEN 'clean' WHEN hv226 BETWEEN 5 AND 11 THEN 'solid' END AS fuel
  FROM members m JOIN children k ON m.survey_id = k.survey_id AND hv001 = k.v001 AND hv002 = k.v002 AND hvidx = b16
  JOIN women w ON w.survey_id = k.survey_id AND w.v001 = k.v001 AND w.v002 = k.v002 AND w.v003 = k.v003
  LEFT JOIN survey_registry r ON r.survey_id = m.survey_id
  WHERE hv103 = 1 AND b16 >= 1 AND b19 BETWEEN 6 AND 59 AND hc57 BETWEEN 1 AND 4 AND v457 BETWEEN 1 AND 4
),
rows AS (SELECT * FROM pairs WHERE fuel IS NOT NULL UNION ALL SELECT * REPLACE ('all' AS fuel) FROM pairs),
s AS (
  SELECT survey_id, fuel, count(*) AS n, sum(w * x * y) AS s11, sum(w * x * (1 - y)) AS s01,
         sum(w * (1 - x) * y) AS s10, sum(w * (1 - x) * (1 - y)) AS s00
  FROM rows GROUP BY ALL
),
psu AS (
  SELECT survey_id, fuel, strata, cluster,
         sum((2 * x - 1) * w * (y / CASE x WHEN 1 THEN s11 ELSE s10 END - (1 - y) / CASE x WHEN 1 THEN s01 ELSE s00 END)) AS z
  FROM rows JOIN s USING (survey_id, fuel) WHERE least(s11, s01, s10, s00) > 0 GROUP BY ALL
),
strata AS (
  SELECT survey_id, fuel, strata, count(*) AS psus,
         CASE WHEN count(*) > 1 THEN count(*) * var_samp(z) ELSE sum(z * z) END AS v FROM psu GROUP BY ALL
),
variance AS (SELECT survey_id, fuel, sqrt(sum(v)) AS se, sum(psus) - count(*) - 1 AS df FROM strata GROUP BY ALL)
SELECT survey_id, fuel, CAST(n AS BIGINT) AS n, 100.0 * s11 / NULLIF(s11 + s01, 0) AS pct_anemic_mother,
       100.0 * s10 / NULLIF(s10 + s00, 0) AS pct_other_mother,
       CASE WHEN se IS NOT NULL THEN ln(s11 / s01) - ln(s10 / s00) END AS log_or, se, CAST(df AS BIGINT) AS df
FROM s LEFT JOIN variance USING (survey_id, fuel)
"""
