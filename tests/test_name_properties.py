"""Archive-name parsing against a plain Python parser, on generated names."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from respira.functions.names import SYSTEM_BY_PREFIX
from respira.sources.listing import with_name_parts

chars = st.sampled_from(list("RDEJSPCHONAMXZ0123456789+.-_ rdma"))
names = st.tuples(st.sampled_from(["RD", "rd", "DO", "DN", "PA", "ZZ", "CH", "Sp", "", "R"]),
                  st.lists(chars, max_size=8).map("".join),
                  st.sampled_from([".dbc", ".DBC", ".Dbc", ".csv", "", "a.dbc"])).map("".join)


def py_parts(name):
    upper = name.upper()
    stem = name.rsplit(".", 1)[0] if "." in name else name
    prefix = upper[:2]
    system = SYSTEM_BY_PREFIX.get(prefix)
    long_enough = len(upper) >= 8

    def two_digits(s):
        return len(s) == 2 and all(ch in "0123456789" for ch in s)

    year = month = None
    if long_enough and two_digits(upper[4:6]):
        yy = int(upper[4:6])
        year = yy + (2000 if yy < 50 else 1900)
    if long_enough and two_digits(upper[6:8]):
        month = int(upper[6:8])
    state = upper[2:4] if long_enough else None
    return (name, upper, stem, system, prefix if system else None, state, year, month)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(names, min_size=1, max_size=30))
def test_name_parts_match_python(spark, generated):
    rows = [(i, f"/land/2020/{n}", 1, 1) for i, n in enumerate(generated) if "/" not in n]
    df = spark.createDataFrame(rows, "file_id long, path string, length long, load_id long")
    got = (with_name_parts(df).orderBy("file_id")
           .select("file_name", "upper_name", "source_stem", "system", "type", "state", "year", "month")
           .collect())
    assert [tuple(r) for r in got] == [py_parts(r[1].rsplit("/", 1)[1]) for r in rows]


def test_dir_year_is_parent_folder(spark):
    df = spark.createDataFrame([(1, "/a/2024/sub/X.dbc", 1, 1), (2, "X.dbc", 1, 1)],
                               "file_id long, path string, length long, load_id long")
    got = [r.dir_year for r in with_name_parts(df).orderBy(F.col("file_id")).collect()]
    assert got == ["sub", ""]
