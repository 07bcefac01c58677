import pytest

from courtcast.defaults import FEATURES
from courtcast.operators import profiles
from courtcast.plans import quality
from courtcast.plans.teams_sql import TEAM_FEATURES_SQL
from courtcast.session import create_small_df
from tests.compare import connect


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approx_quantiles_are_within_one_percent_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates_df = quality.approx_feature_quantiles(spark, data_dir).toPandas()
    features_df = connect(data_dir).sql(TEAM_FEATURES_SQL).df()

    assert len(estimates_df) == features_df.season.nunique() * len(FEATURES) * 5
    assert (
        estimates_df.sort_values("pct")
        .groupby(["season", "feature"])
        .estimate.diff()
        .dropna()
        >= 0
    ).all()
    for row in estimates_df.itertuples():
        values = features_df[features_df.season == row.season][row.feature].dropna()
        target_rank = len(values) * row.pct / 100
        rank_tolerance = len(values) / 100 + 1
        epsilon = 1e-9 * abs(row.estimate)
        assert row.n_values == len(values)
        assert (values < row.estimate - epsilon).sum() <= target_rank + rank_tolerance
        assert (values <= row.estimate + epsilon).sum() >= target_rank - rank_tolerance


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approx_coverage_is_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_df = connect(data_dir).sql("""
        SELECT system_name, count(*) AS n, count(DISTINCT team_id) AS teams,
               count(DISTINCT (season, team_id)) FILTER (rank_day >= 128) AS late
        FROM rankings WHERE ordinal_rank IS NOT NULL GROUP BY ALL""").df()
    joined_df = exact_df.merge(
        quality.approx_system_coverage(spark, data_dir).toPandas(), how="outer"
    )

    assert (joined_df.n == joined_df.n_rows).all()
    assert (
        (joined_df.approx_teams - joined_df.teams).abs() <= 0.05 * joined_df.teams
    ).all()
    assert (
        (joined_df.approx_late_team_seasons - joined_df.late).abs()
        <= 0.05 * joined_df.late
    ).all()


def test_column_profiles_count_code_points_and_cover_empty_tables(spark):
    schema = "id bigint, name string"
    tables = {
        "filled": create_small_df(
            spark, [(-12, "é🏀"), (-12, "É🏀"), (7, None), (None, "")], schema
        ),
        "empty": create_small_df(spark, [], schema),
    }
    assert sorted(profiles.profile_columns(tables).collect()) == [
        ("empty", "id", 0, 0, 0, 0),
        ("empty", "name", 0, 0, 0, 0),
        ("filled", "id", 4, 1, 2, 7),
        ("filled", "name", 4, 1, 3, 4),
    ]


def test_correlation_is_null_for_constant_column(spark):
    df = create_small_df(
        spark, [(1, -2, 5), (2, -4, 5), (4, -8, 5)], "a int, b int, c int"
    )
    actual = {
        (row.var_a, row.var_b): row.correlation
        for row in profiles.feature_correlations(df, "abc").collect()
    }
    assert actual == {("a", "b"): pytest.approx(-1), ("a", "c"): None, ("b", "c"): None}
