"""Build and validate tournament fields, slot assignments and possible matchups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from courtcast.defaults import FEATURES, FIELD_SIZE
from courtcast.functions.seeds import draw_slot, lacks_digits, seed_number
from courtcast.functions.stages import is_bracket_size
from courtcast.operators.features import fill_defaults
from courtcast.operators.matchups import add_feature_diffs
from courtcast.operators.ranks import get_rank_snapshot
from courtcast.operators.sequences import add_channel_diffs, build_padded_channels
from courtcast.operators.skew import lookup_join, top_n_per_group
from courtcast.session import get_shuffle_partitions
from courtcast.sources.schemas import BRACKET_KEY, TEAM_SEASON_KEY

PAIR_COLUMNS = ["slot_a", "slot_b", "team_a", "team_b"]


def build_tournament_field(seeds: DataFrame, size: int = FIELD_SIZE) -> DataFrame:
    """Assign zero-based slots to the first `size` entrants of each bracket in file order, ignoring seed codes."""
    return top_n_per_group(seeds, BRACKET_KEY, ["row_pos"], size, "place").select(
        *BRACKET_KEY,
        expr("place - 1 AS slot"),
        "team_id",
        "seed_code",
        count("*")
        .over(Window.partitionBy(BRACKET_KEY))
        .cast("int")
        .alias("field_size"),
    )


def filter_playable_fields(field: DataFrame) -> DataFrame:
    """Keep entrants whose field size is valid for a single-elimination bracket."""
    return field.filter(is_bracket_size(col("field_size")))


def find_unplayable_fields(seeds: DataFrame, size: int = FIELD_SIZE) -> DataFrame:
    """Return the bracket key and size of each field that `filter_playable_fields` excludes."""
    field_sizes = seeds.groupBy(BRACKET_KEY).agg(
        expr(f"int(least(count(*), {size})) AS field_size")
    )
    return field_sizes.filter(~is_bracket_size(col("field_size")))


def validate_fields(
    seeds: DataFrame, active_teams: DataFrame, size: int = FIELD_SIZE
) -> DataFrame:
    """Return entrant counts, data quality counts and a `status` showing whether models can score each bracket.

    `active_teams` has one row per season and team with at least one game.
    """
    teams_with_games = active_teams.select(TEAM_SEASON_KEY).withColumn(
        "has_games", lit(True)
    )
    quality_counts = (
        lookup_join(
            build_tournament_field(seeds, size), teams_with_games, TEAM_SEASON_KEY
        )
        .groupBy(BRACKET_KEY)
        .agg(
            expr("count(*) AS field_size"),
            expr("count_if(has_games IS NULL) AS n_without_games"),
            count_if(lacks_digits("seed_code")).alias("n_bad_codes"),
        )
    )
    status = (
        when(~is_bracket_size(col("field_size")), "bad_size")
        .when(col("n_without_games") > 0, "missing_games")
        .otherwise("ok")
    )
    entrant_counts = seeds.groupBy(BRACKET_KEY).agg(expr("count(*) AS n_entrants"))
    return entrant_counts.join(quality_counts, BRACKET_KEY).select(
        *BRACKET_KEY,
        "n_entrants",
        "field_size",
        expr("n_entrants - field_size AS n_cut"),
        "n_without_games",
        "n_bad_codes",
        status.alias("status"),
    )


def select_slot_entrants(seeds: DataFrame) -> DataFrame:
    """Select the first two entrants for each slot of the seeded draw, numbered 1 and 2 in `claim`."""
    candidates = seeds.withColumn("slot", draw_slot("seed_code")).filter(
        "slot IS NOT NULL"
    )
    return top_n_per_group(candidates, [*BRACKET_KEY, "slot"], ["row_pos"], 2, "claim")


def build_seeded_draw(seeds: DataFrame) -> DataFrame:
    """Return each entrant's slot in the seeded draw (1 plays 16). For a null slot, `status` gives the reason."""
    slot_assignments = select_slot_entrants(seeds).select(
        "row_pos",
        "slot",
        count("*").over(Window.partitionBy(*BRACKET_KEY, "slot")).alias("n_holders"),
    )
    status = (
        when(col("n_holders") == 1, "direct")
        .when(col("n_holders") == 2, "play_in")
        .when(draw_slot("seed_code").isNotNull(), "surplus")
        .otherwise("bad_code")
    )
    return seeds.join(slot_assignments, "row_pos", "left").select(
        *TEAM_SEASON_KEY, "league_id", "slot", status.alias("status")
    )


def find_unassigned_entrants(seeds: DataFrame) -> DataFrame:
    """Return entrants that have no slot in the seeded draw, with the reason in `status`."""
    return build_seeded_draw(seeds).filter("slot IS NULL").drop("slot")


def build_draw_with_play_ins(seeds: DataFrame) -> DataFrame:
    """Split each slot of the seeded draw in two, so play-ins become a regular first round with byes."""
    return select_slot_entrants(seeds).selectExpr(
        *BRACKET_KEY, "2 * slot + claim - 1 AS slot", "team_id", "seed_code"
    )


def validate_draws(seeds: DataFrame, active_teams: DataFrame) -> DataFrame:
    """Return each seeded bracket's size, its number of entrants without games, and whether models can score it."""
    entrants = with_team_inputs(
        build_draw_with_play_ins(seeds), active_teams.select(TEAM_SEASON_KEY)
    )
    status = "CASE WHEN field_size < 2 THEN 'bad_size' WHEN n_without_games > 0 THEN 'missing_games' ELSE 'ok' END"
    return (
        entrants.groupBy(BRACKET_KEY)
        .agg(
            expr("count(*) AS field_size"),
            expr("count_if(NOT has_inputs) AS n_without_games"),
        )
        .withColumn("status", expr(status))
    )


def with_seed_and_rank(entrants: DataFrame, rankings: DataFrame) -> DataFrame:
    """Add the seed and rank required by the fixed seed/rank model, filling missing values with defaults."""
    ranked = lookup_join(entrants, get_rank_snapshot(rankings), TEAM_SEASON_KEY)
    return fill_defaults(
        ranked.select(
            *BRACKET_KEY,
            "slot",
            "team_id",
            seed_number("seed_code").alias("seed"),
            "rank",
        )
    )


def with_team_inputs(field: DataFrame, teams: DataFrame) -> DataFrame:
    """Left join per-team columns onto the field, setting `has_inputs` to false for unmatched entrants."""
    entrants = field.select(*BRACKET_KEY, "slot", "team_id")
    return lookup_join(
        entrants, teams.withColumn("has_inputs", lit(True)), TEAM_SEASON_KEY
    ).fillna({"has_inputs": False})


def collect_entrants(entrants: DataFrame) -> DataFrame:
    """Collect each bracket's `entrants` into an array of structs sorted by slot. The slot count bounds its size.

    The partition count is explicit because downstream steps greatly expand this small output, and adaptive
    query execution (AQE) would coalesce it into too few tasks. The keys are reversed because Spark removes a
    repartition that matches the shuffle used to select the field, and AQE then coalesces that shuffle.
    """
    entrant_struct = struct(
        "slot",
        *[name for name in entrants.columns if name not in (*BRACKET_KEY, "slot")],
    )
    repartitioned = entrants.repartition(
        get_shuffle_partitions(entrants.sparkSession), *reversed(BRACKET_KEY)
    )
    return repartitioned.groupBy(BRACKET_KEY).agg(
        sort_array(collect_list(entrant_struct)).alias("entrants")
    )


def build_field_pairs(field: DataFrame) -> DataFrame:
    """Build all possible matchups per field (up to 2,016 for 64 slots), suffixing entrant columns `_a` and `_b`.

    Team A has the lower slot. Join team columns onto the field first, so the pairs are generated within each
    partition and never shuffled.
    """
    aliases = {
        name: "team" if name == "team_id" else name
        for name in field.columns
        if name not in BRACKET_KEY
    }
    side_exprs = [
        f"{side}.{name} AS {alias}_{side}"
        for name, alias in aliases.items()
        for side in "ab"
    ]
    return (
        collect_entrants(field)
        .selectExpr(*BRACKET_KEY, "entrants", "posexplode(entrants) AS (n_earlier, b)")
        .selectExpr(*BRACKET_KEY, "b", "explode(slice(entrants, 1, n_earlier)) AS a")
        .selectExpr(*BRACKET_KEY, *side_exprs)
    )


def build_feature_pairs(teams: DataFrame, field: DataFrame) -> DataFrame:
    """Build a field's matchups with the feature differences used by the tabular models."""
    return add_feature_diffs(
        build_field_pairs(
            with_team_inputs(field, teams.select(*TEAM_SEASON_KEY, *FEATURES))
        )
    )


def build_sequence_pairs(teams: DataFrame, field: DataFrame, n_games: int) -> DataFrame:
    """Build a field's matchups with channel differences over the last `n_games` games for the sequence model."""
    return add_channel_diffs(
        build_field_pairs(
            with_team_inputs(
                field, build_padded_channels(teams, n_games).drop("n_taken")
            )
        )
    )
