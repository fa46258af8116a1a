import math

import numpy as np
import pytest

from tests.support import assert_same_rows, create_df
from tradeflow.columns import SOURCE
from tradeflow.functions.local_regression import student_quantile
from tradeflow.operators.shares import CATCH
from tradeflow.operators.smoothing import loess_band, loess_fit
from tradeflow.plans import trade
from tradeflow.plans.flow_drilldowns import smoothed_export_shares

POINTS_SCHEMA = "country string, x double, y double"


def fit_local_polynomial(x, y, x0):
    """Evaluate a tricube-weighted quadratic fit at ``x0``; ``y`` may have a column per response."""
    distance = np.abs(x - x0)
    radius = np.sort(distance)[max(math.floor(0.75 * len(x)) - 1, 0)]
    in_radius = distance < radius
    if len(set(x[in_radius])) < 3:
        return np.full(y.shape[1:], np.nan)
    weight = (1 - (distance[in_radius] / radius) ** 3) ** 3
    return np.polyfit((x[in_radius] - x0) / radius, y[in_radius], 2, w=np.sqrt(weight))[
        -1
    ]


@pytest.mark.parametrize(
    ("df", "quantile"),
    [
        (1, 12.7062047362),
        (2, 4.3026527297),
        (5, 2.5705818356),
        (30, 2.0422724563),
        (1000, 1.9623390808),
    ],
)
def test_student_quantile_matches_reference_values(df, quantile):
    assert student_quantile(0.975, df) == pytest.approx(quantile, rel=1e-9)


def test_loess_fit_reproduces_quadratic_and_returns_null_for_degenerate_groups(spark):
    quadratic_rows = [(None, float(x), float(x * x)) for x in range(1, 13)]
    degenerate_rows = [
        (None, 5.5, None),
        (None, None, 1.0),
        ("one", 1.0, 1.0),
        ("none", None, None),
    ]
    degenerate_rows += [("flat", 2.0, float(y)) for y in range(9)]
    fitted_df = loess_fit(
        create_df(spark, POINTS_SCHEMA, quadratic_rows + degenerate_rows),
        "x",
        "y",
        by=["country"],
    )
    assert_same_rows(
        fitted_df,
        [(*row, row[2]) for row in quadratic_rows]
        + [(*row, None) for row in degenerate_rows],
    )


def test_loess_band_requires_fit_at_every_observed_point(spark):
    rows = [("tied", float(min(x, 10)), float(x % 7)) for x in range(60)]
    rows += [("short", float(x), 1.0) for x in range(9)]
    band = loess_band(
        create_df(spark, POINTS_SCHEMA, rows), "x", "y", by=["country"]
    ).toPandas()
    assert band.country.tolist() == ["tied"] * 80
    assert band.band_low.isna().all()
    assert band.fitted_y.isna().any() and band.fitted_y.notna().any()


@pytest.mark.parametrize("query", [trade.country_profile, smoothed_export_shares])
def test_profiles_match_pointwise_reference_fit(spark, medium_release, query):
    profile = query(spark, medium_release).toPandas()
    assert profile[profile.share.isna()].fitted_share.isna().all()
    assert profile.fitted_share.notna().sum() > 200
    for _, country_rows in profile.dropna(subset="share").groupby(SOURCE, dropna=False):
        x, y = country_rows[CATCH].to_numpy(), country_rows.share.to_numpy()
        np.testing.assert_allclose(
            country_rows.fitted_share,
            [fit_local_polynomial(x, y, x0) for x0 in x],
            atol=1e-6,
        )


def test_confidence_bands_match_reference_formulas(spark, medium_release):
    panel = trade.export_landings_panel(spark, medium_release).dropna(subset="share")
    bands = trade.share_curve_band(spark, medium_release)
    panel, bands = (df.fillna({SOURCE: "none"}).toPandas() for df in (panel, bands))
    eligible_groups = {
        source: rows
        for source, rows in panel.groupby(SOURCE)
        if rows[CATCH].nunique() >= 10
    }
    assert set(bands[SOURCE]) == set(eligible_groups)
    for source, rows in eligible_groups.items():
        x, y, identity = (
            rows[CATCH].to_numpy(),
            rows.share.to_numpy(),
            np.eye(len(rows)),
        )
        grid = np.linspace(x.min(), x.max(), 80)
        grid_weights, hat_matrix = (
            np.array([fit_local_polynomial(x, identity, x0) for x0 in xs])
            for xs in (grid, x)
        )
        residual_gram = (identity - hat_matrix).T @ (identity - hat_matrix)
        sigma = math.sqrt(np.sum((y - hat_matrix @ y) ** 2) / np.trace(residual_gram))
        quantile = student_quantile(
            0.975,
            np.trace(residual_gram) ** 2 / np.trace(residual_gram @ residual_gram),
        )
        curve = grid_weights @ y
        margin = sigma * quantile * np.linalg.norm(grid_weights, axis=1)
        band = (
            bands[bands[SOURCE] == source].sort_values("grid_no").drop(columns=SOURCE)
        )
        expected = np.column_stack(
            [range(1, 81), grid, curve, curve - margin, curve + margin]
        )
        np.testing.assert_allclose(band, expected, rtol=1e-6, atol=1e-6)
