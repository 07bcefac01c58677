import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtcast.operators import medians
from courtcast.operators.scaling import (
    FeatureScale,
    Scaler,
    fit_scaler,
    impute_median,
    standardize,
)
from courtcast.session import create_small_df


def make_df_from_columns(spark, **columns):
    schema = ", ".join(f"{name} double" for name in columns)
    return create_small_df(spark, zip(*columns.values(), strict=True), schema)


def test_scaler_uses_interpolated_median_and_population_stddev(spark):
    df = make_df_from_columns(
        spark, x=[-3, -1, 1, 3, None], constant=[7] * 5, missing=[None] * 5
    )
    scaler = fit_scaler(df, ["x", "constant", "missing"])

    assert scaler["x"] == FeatureScale("x", n_rows=5, n_missing=1, fill=0, mean=0, sd=2)
    assert scaler["constant"] == FeatureScale(
        "constant", n_rows=5, n_missing=0, fill=7, mean=7, sd=1
    )
    assert scaler["missing"] == FeatureScale(
        "missing", n_rows=5, n_missing=5, fill=0, mean=0, sd=1
    )
    assert [row.x for row in impute_median(df, scaler).collect()] == [-3, -1, 1, 3, 0]
    scaled = standardize(df, scaler).toArrow().to_pydict()
    assert (scaled["x_z"], scaled["constant_z"]) == ([-1.5, -0.5, 0.5, 1.5, 0], [0] * 5)


def test_empty_input_yields_identity_scaler(spark):
    assert fit_scaler(make_df_from_columns(spark, x=[]), ["x"])["x"] == FeatureScale(
        "x", 0, 0, fill=0, mean=0, sd=1
    )


@pytest.mark.parametrize("n", [20_000, 20_001])
def test_scaler_stats_are_exact_for_edge_case_distributions(spark, n):
    rng = np.random.default_rng(n)
    columns = {
        "smooth": rng.normal(70, 9, n),
        "heavy_tailed": -np.exp(rng.normal(0, 12, n)),
        "tied": rng.integers(0, 4, n).astype(float),
        "crowded": np.where(
            rng.random(n) < 0.9, 1 + rng.integers(0, 999, n) * 2.0**-52, 1e9
        ),
        "gappy": np.where(rng.random(n) < 0.3, np.nan, rng.exponential(5, n)),
    }
    df = make_df_from_columns(
        spark,
        **{
            name: np.where(np.isnan(values), None, values)
            for name, values in columns.items()
        },
    )
    scaler = fit_scaler(df, list(columns))
    for name, values in columns.items():
        imputed = np.where(np.isnan(values), np.nanmedian(values), values)
        assert scaler[name].fill == np.nanmedian(values), name
        assert (scaler[name].mean, scaler[name].sd) == pytest.approx(
            (imputed.mean(), imputed.std()), rel=1e-10
        ), name


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.floats(-1e30, 1e30), min_size=1, max_size=40))
def test_median_matches_numpy_for_arbitrary_values(spark, values):
    assert fit_scaler(make_df_from_columns(spark, x=values), ["x"])[
        "x"
    ].fill == np.median(values)


def test_median_of_symmetric_column_needs_no_second_pass(spark):
    values = np.random.default_rng(1).normal(0, 5, 500)
    _, bins = medians.compute_sign_bins(
        make_df_from_columns(spark, x=[*values, *-values]), ["x"]
    )
    assert medians.compute_exact_medians(None, bins) == {"x": 0}


def test_scaler_round_trip_preserves_feature_order(spark, tmp_path):
    scaler = fit_scaler(
        make_df_from_columns(spark, b=[0.1, 0.7, None], a=[1e-7, 3, 4]), ["b", "a"]
    )
    scaler.save(spark, str(tmp_path))
    assert Scaler.load(spark, str(tmp_path)) == scaler
    assert [row.feature for row in scaler.to_frame(spark).collect()] == ["b", "a"]
