"""Column builders on small rows built here, including boundary and NULL codes."""

import pytest
from pyspark.sql import functions as F

from surveyspark.functions import recode as R
from surveyspark.functions.distributions import t_quantile, t_two_sided_p
from surveyspark.functions.text import ci_text, or_text, stars, term_label


def one_col(spark, values, dtype="int"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


def test_recode_binary_yes_wins_and_null(spark):
    df = one_col(spark, [1, 2, 3, None, 9])
    got = [r[0] for r in df.select(R.recode_binary("c", [1, 2], [2, 3])).collect()]
    assert got == [1, 1, 0, None, None]


def test_fuel_preset_lets_clean_codes_win():
    assert R.RECODE_PRESETS["dirtyfuel"] == ((5, 6, 7, 8, 9, 10, 11), (1, 2, 3, 4, 12))


@pytest.mark.parametrize("code,want", [(1, 0), (4, 0), (5, 1), (11, 1), (12, 0), (95, None),
                                       (96, None), (None, None)])
def test_dirtyfuel(spark, code, want):
    got = one_col(spark, [code]).select(R.recode_preset("dirtyfuel", "c")).first()[0]
    assert got == want


def test_age_group_is_closed_on_the_left_only(spark):
    breaks, labels = (0, 6, 12, 24, 36, 48, 60), ("<6", "6-11", "12-23", "24-35", "36-47", "48-59")
    df = one_col(spark, [-1, 0, 5, 6, 59, 60, None])
    got = [r[0] for r in df.select(R.age_group("c", breaks, labels)).collect()]
    assert got == [None, "<6", "<6", "6-11", "48-59", None, None]


def test_age_group_right_closed(spark):
    df = one_col(spark, [0, 5, 6, 10])
    got = [r[0] for r in df.select(R.age_group("c", (0, 5, 10), ("a", "b"), right=True)).collect()]
    assert got == [None, "a", "b", "b"]


def test_age_group_label_count_checked():
    with pytest.raises(ValueError):
        R.age_group("c", (0, 5, 10), ("a",))


def test_child_anemia_only_6_to_59_months(spark):
    rows = [(2, 5), (2, 6), (4, 59), (3, 60), (9, 30), (None, 30), (1, None)]
    df = spark.createDataFrame(rows, "hc57 int, b19 int")
    got = [r[0] for r in df.select(R.child_anemia("hc57", "b19")).collect()]
    assert got == [None, 1, 0, None, None, None, None]


def test_low_birthweight_has_no_upper_bound(spark):
    rows = [(2499, 1), (2500, 1), (9998, 1), (2000, 2), (None, 1), (2000, None)]
    df = spark.createDataFrame(rows, "m19 int, m19a int")
    got = [r[0] for r in df.select(R.low_birthweight("m19", "m19a")).collect()]
    assert got == [1, 0, 0, None, None, None]


def test_scale_variable(spark):
    got = one_col(spark, [12, None]).select(R.scale_variable("c", 1 / 12)).collect()
    assert got[0][0] == pytest.approx(1.0) and got[1][0] is None


@pytest.mark.parametrize("n,flag,text", [(0, "*", "0*"), (24, "*", "24*"), (25, "()", "(25)"),
                                         (49, "()", "(49)"), (50, "", "50")])
def test_suppression_flag_and_text(spark, n, flag, text):
    df = spark.createDataFrame([(n,)], "n bigint")
    r = df.select(R.suppression_flag("n").alias("f"),
                  R.flagged_count(F.col("n"), R.suppression_flag("n")).alias("t")).first()
    assert (r["f"], r["t"]) == (flag, text)


def test_stars_and_ci_text(spark):
    rows = [(0.0009, 0.5, 2.0), (0.001, 1.234, 10.0), (0.049, 0.125, 0.135), (0.05, None, 1.0),
            (None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "p double, lo double, hi double")
    got = df.select(stars(F.col("p")), ci_text(F.col("lo"), F.col("hi"))).collect()
    assert [tuple(r) for r in got] == [
        ("***", "(0.5, 2)"), ("**", "(1.23, 10)"), ("*", "(0.12, 0.14)"), ("", None), ("", "(1, 1)")
    ]


def test_or_text_keeps_two_decimals(spark):
    df = spark.createDataFrame([(1.5, 1.1, 2.05)], "e double, lo double, hi double")
    got = df.select(or_text(F.col("e"), F.col("lo"), F.col("hi"))).first()[0]
    assert got == "1.50 (1.10–2.05)"


def test_term_labels(spark):
    terms = ["dirtyfuel", "wealth_factorpoorest", "male", "age_group20-24", "x_y_z"]
    df = spark.createDataFrame([(t,) for t in terms], "t string")
    got = [r[0] for r in df.select(term_label(F.col("t"))).collect()]
    assert got == ["Unclean fuel use", "  Wealth: poorest", "Male sex (child)",
                   "Age group20-24", "X y z"]


@pytest.mark.parametrize("df,q", [(1, 12.706204736), (10, 2.228138852), (30, 2.042272456),
                                  (1000, 1.962339081)])
def test_t_quantiles(df, q):
    assert t_quantile(0.975, df) == pytest.approx(q, rel=1e-8)
    assert t_two_sided_p(q, df) == pytest.approx(0.05, rel=1e-8)
