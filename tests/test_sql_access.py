"""SQL views and SQL lookup functions agree with the Python API."""

import pytest

from croplog.functions.patterns import contains_pattern
from croplog.operators import lookups, reports
from croplog.plans import sql_access
from croplog.plans.reference import reference_sql
from croplog.sources.dataset import CropTables
from tests.helpers import diff, duck_rows, rows, same_multiset


@pytest.mark.parametrize("name", ["sql_over_views", "sql_lookup_function", "sql_record_lookups"])
def test_matches_reference_sql(spark, sf01, name):
    got = rows(getattr(sql_access, name)(spark, sf01))
    want = duck_rows(sf01, reference_sql(name))
    assert same_multiset(got, want), diff(got, want)


def test_views_equal_direct_join(spark, sf01):
    t = CropTables(spark, sf01)
    direct = (reports.active_plants(t.plant, t.plant_type)
              .join(reports.plant_locations(t.plant, t.field_location), "plant_id")
              .select("plant_id", "plant_name", "field_name", "field_column", "field_row"))
    assert same_multiset(rows(sql_access.sql_over_views(spark, sf01)), rows(direct))


@pytest.fixture
def catalogue(spark):
    # Made-up catalogue rows with awkward text.
    data = [(1, "Plum", "Plum ", 1, "d", False), (2, "plum", " plum", 1, "d", False), (3, "Pepper", "Jalapeño", 1, "d", False),
            (4, None, None, 1, "d", True), (5, "Odd", "a\\b.c(d)", 1, "d", False), (6, "Odd", "50% [x] ^y$", 1, "d", False),
            (7, "Odd", "line\nbreak", 1, "d", False)]
    return spark.createDataFrame(data, "plant_type_id bigint, plant_name string, plant_breed string, "
                                       "days_to_harvest int, description string, archived boolean")


TERMS = ["p_um", "p%m", "[o-q]lum", "[^p]lum", "a\\b.c(d)", ".", "(", "x[", "[%]", "^y", "y$", "[x]", "50%",
         "JALAPEÑO", "ñ", "e%b", "", None, "plum  ", "Plum", " plum",
         "x%]", "[[]", "[]", "[^]", "[z-a]", "[^z-a]", "[]x]", "[a-]", "[^^]", "\\E", "[\\]", "[a&&b]", "[x]]"]


@pytest.mark.parametrize("exact", [False, True])
def test_sql_functions_equal_python_lookups(spark, catalogue, exact):
    sql_access.register_lookup_functions(spark, catalogue)
    for term in TERMS:
        for fn, py in (("find_breed", lookups.find_breed), ("find_type", lookups.find_type)):
            got = rows(spark.sql(f"SELECT * FROM {fn}(:term, :exact)", args={"term": term, "exact": exact}))
            want = rows(py(catalogue, term, exact=exact))
            assert same_multiset(got, want), (fn, term, exact, got, want)


@pytest.mark.parametrize("term, found", [
    ("x%]", [6]), ("[[]", [6]), ("[]", []), ("[^]", [6]), ("[z-a]", []), ("[^z-a]lum", [1, 2]), ("[]x]]", [6]),
    ("[a-c]l", [3]), ("[\\]b", [5]), ("[^o]um", [1, 2]), ("k[l-]", []), ("\\b", [5]), ("e%b", [7])])
def test_patterns_find_these_breeds(spark, catalogue, term, found):
    assert sorted(r[0] for r in rows(catalogue.where(contains_pattern("plant_breed", term)))) == found
