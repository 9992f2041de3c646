"""Property checks of the recodes against plain Python on random inputs."""

from hypothesis import given, settings
from hypothesis import strategies as st

from surveyspark.functions import recode as R

codes = st.lists(st.integers(min_value=-3, max_value=15), max_size=5)
values = st.lists(st.one_of(st.none(), st.integers(min_value=-3, max_value=15)),
                  min_size=1, max_size=30)


@settings(max_examples=15, deadline=None)
@given(yes=codes, no=codes, xs=values)
def test_recode_binary_matches_set_membership(spark, yes, no, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i int, c int")
    got = [r[1] for r in df.select("i", R.recode_binary("c", yes, no)).orderBy("i").collect()]
    want = [None if x is None else 1 if x in yes else 0 if x in no else None for x in xs]
    assert got == want


@settings(max_examples=15, deadline=None)
@given(xs=st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=70)),
                   min_size=1, max_size=30))
def test_age_group_matches_bisection(spark, xs):
    import bisect

    breaks = (0, 6, 12, 24, 36, 48, 60)
    labels = ("<6", "6-11", "12-23", "24-35", "36-47", "48-59")
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i int, c int")
    got = [r[1] for r in df.select("i", R.age_group("c", breaks, labels)).orderBy("i").collect()]
    want = []
    for x in xs:
        if x is None or x < breaks[0] or x >= breaks[-1]:
            want.append(None)
        else:
            want.append(labels[bisect.bisect_right(breaks, x) - 1])
    assert got == want
