import pytest

from tests.support import assert_same_rows, create_df
from tradeflow.operators import charts

CELLS_SCHEMA = "year int, label string, t double"


def test_other_bucket_excludes_nulls_and_labels_at_cutoff(spark):
    rows = [
        (1, "A", 60.0),
        (1, "B", 35.0),
        (1, "C", 3.0),
        (1, "D", 1.0),
        (1, None, 1.0),
        (1, "E", None),
    ]
    series = charts.series_by_category(
        create_df(spark, CELLS_SCHEMA, rows), "label", "t", cutoff=0.03
    )
    assert_same_rows(
        series.drop("year"), [("A", 60), ("B", 35), ("C", 3), ("Other", 1), (None, 1)]
    )


@pytest.mark.parametrize("stacked", [True, False])
def test_only_stacked_series_are_zero_filled(spark, stacked):
    rows = [(1, "A", 5.0), (None, "B", 5.0)]
    series = charts.series_by_category(
        create_df(spark, CELLS_SCHEMA, rows), "label", "t", stacked=stacked
    )
    assert_same_rows(series, rows + [(None, "A", 0), (1, "B", 0)] * stacked)


def test_facets_share_years_and_labels(spark):
    rows = [("x", 1, "A", 9.0), (None, 2, "B", 8.0), ("small", 3, "C", 7.0)]
    df = create_df(spark, f"facet string, {CELLS_SCHEMA}", rows)
    expected = {(f, y, label): 0 for f in ("x", None) for y in (1, 2) for label in "AB"}
    expected.update({row[:3]: row[3] for row in rows[:2]})
    facets = charts.series_faceted(df, "facet", "label", "t", n_facets=2)
    assert_same_rows(facets, [(*key, t) for key, t in expected.items()])


def test_top_n_breaks_ties_by_label_with_nulls_last(spark):
    rows = [(1, "A", 10.0), (1, None, 5.0), (1, "C", 5.0), (1, "B", 2.0), (2, "B", 3.0)]
    ranking = charts.top_n_breakdown(
        create_df(spark, CELLS_SCHEMA, rows), "label", "t", 2, ["year"]
    )
    assert_same_rows(
        ranking, [("A", 1, 10, 10, 1), ("B", 1, 2, 5, 2), ("B", 2, 3, 5, 2)]
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_node_weights_are_computed_per_stage(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("nothing_is_small")
    rows = [
        ("A", "B", "C", 97.0),
        ("B", "A", "C", 1.0),
        ("C", "A", "C", 1.0),
        (None, "B", "A", 1.0),
    ]
    df = create_df(spark, "a string, b string, c string, t double", rows)
    paths = charts.flow_paths(df, ["a", "b", "c"], "t")
    assert_same_rows(
        paths,
        [("A", "B", "C", 97), ("Other", "Other", "C", 2), (None, "B", "Other", 1)],
    )
    links = charts.path_links(paths, ["a", "b", "c"], "t")
    assert_same_rows(links.groupBy("link_no").sum("t"), [(1, 100), (2, 100)])
