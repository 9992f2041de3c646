"""Every job with an independent SQL statement returns exactly what the SQL
returns in DuckDB over the same tables (rounded to 6 decimals, as a bag of
rows), on the smallest scale and on the table copy with odd rows."""

import math
import os

import duckdb
import pytest

from surveyspark.plans import jobs
from surveyspark.plans import jobs_sql as sql

TABLES = ("members", "women", "children", "value_labels", "survey_registry", "fuel_indicators")

CASES = [
    (jobs.merge_keys, sql.MEMBER_KEYS_AS_WOMEN_KEYS_SQL),
    (jobs.de_facto_filter, sql.DE_FACTO_MEMBERS_SQL),
    (jobs.child_record_filter, sql.LISTED_CHILD_RECORDS_SQL),
    (jobs.link_children, sql.MEMBERS_WITH_CHILD_RECORDS_SQL),
    (jobs.under_five_filter, sql.UNDER_FIVE_MEMBERS_SQL),
    (jobs.link_women, sql.MEMBERS_WITH_INTERVIEWS_SQL),
    (jobs.design_columns, sql.WOMEN_DESIGN_COLUMNS_SQL),
    (jobs.recode_binary, sql.ELECTRICITY_INDICATOR_SQL),
    (jobs.recode_dirtyfuel, sql.SOLID_FUEL_SQL),
    (jobs.recode_electricity, sql.HOUSEHOLD_ELECTRICITY_SQL),
    (jobs.recode_outsidecook, sql.OUTDOOR_COOKING_SQL),
    (jobs.recode_smoking, sql.FREQUENT_SMOKING_SQL),
    (jobs.recode_male_head, sql.MALE_HEAD_SQL),
    (jobs.recode_urban, sql.URBAN_RESIDENCE_SQL),
    (jobs.recode_male, sql.MALE_MEMBER_SQL),
    (jobs.recode_anemia, sql.WOMEN_ANEMIA_SQL),
    (jobs.recode_pregterm, sql.TERMINATED_PREGNANCY_SQL),
    (jobs.recode_hypertension, sql.HYPERTENSION_BY_REGISTRY_COLUMN_SQL),
    (jobs.recode_cough, sql.CHILD_COUGH_SQL),
    (jobs.child_anemia, sql.CHILD_ANEMIA_6_TO_59_MONTHS_SQL),
    (jobs.low_birthweight, sql.LOW_BIRTHWEIGHT_FROM_CARD_SQL),
    (jobs.age_group, sql.AGE_BANDS_SQL),
    (jobs.factor_relevel, sql.WEALTH_FACTOR_RICHEST_FIRST_SQL),
    (jobs.scale_variable, sql.CHILD_AGE_IN_YEARS_SQL),
    (jobs.passthrough_variable, sql.REGION_STRATIFIER_SQL),
    (jobs.decode_labels, sql.REGION_LABELS_SQL),
    (jobs.ingest_codebook, sql.CODEBOOK_SQL),
    (jobs.women_population, sql.WOMEN_POPULATION_SQL),
    (jobs.children_population, sql.CHILDREN_POPULATION_SQL),
    (jobs.crosstab_unweighted, sql.CROSSTAB_COUNTS_SQL),
    (jobs.crosstab_weighted, sql.CROSSTAB_WEIGHT_SUMS_SQL),
    (jobs.crosstab_totals, sql.CROSSTAB_TOTAL_ROWS_SQL),
    (jobs.suppression_flag, sql.SMALL_COUNT_FLAGS_SQL),
    (jobs.flagged_count, sql.FLAGGED_YES_COUNTS_SQL),
    (jobs.crosstab_report, sql.CROSSTAB_REPORT_SQL),
    (jobs.crosstab_extra_stratifiers, sql.CROSSTAB_EXTRA_STRATIFIERS_SQL),
    (jobs.correlation_matrix, sql.PREDICTOR_CORRELATIONS_SQL),
    (jobs.collinear_pairs, sql.COLLINEAR_PREDICTOR_PAIRS_SQL),
    (jobs.women_anemia_by_region, sql.WEIGHTED_ANEMIA_BY_REGION_SQL),
    (jobs.valid_outcome_counts, sql.OUTCOME_VALID_COUNTS_SQL),
    (jobs.complete_cases, sql.MODEL_COMPLETE_CASES_SQL),
    (jobs.survey_design, sql.STRATUM_DESIGN_SQL),
    (jobs.outcome_weight_override, sql.OUTCOME_WEIGHT_TOTALS_SQL),
    (jobs.anemia_fuel_association, sql.SOLID_FUEL_ANEMIA_ODDS_RATIO_SQL),
    (jobs.sample_funnel, sql.SAMPLE_FUNNEL_SQL),
    (jobs.spec_binding_check, sql.SPEC_SOURCE_STATUS_SQL),
    (jobs.indicator_country_series, sql.COUNTRY_SERIES_SQL),
    (jobs.indicator_region_series, sql.AFRICA_REGION_SERIES_SQL),
    (jobs.indicator_world_series, sql.WORLD_SERIES_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is not None, str(v)) for v in r))


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.mark.parametrize("job,statement", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, folder, job, statement):
    df = job(spark, folder)
    rel = _duck(folder).sql(statement)
    assert list(df.columns) == list(rel.columns)
    got = _sorted([tuple(_norm(v) for v in r) for r in df.collect()])
    want = _sorted([tuple(_norm(v) for v in r) for r in rel.fetchall()])
    assert len(got) == len(want)
    assert got == want
