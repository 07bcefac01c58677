"""Default parameters of the forecast. Operators take them as keyword arguments."""

FORECAST_SEASON = 2026
RANDOM_SEED = 42

# Rankings: the first day of the final week, and the snapshot used for the rank feature.
FINAL_WEEK_DAY = 128
SNAPSHOT_DAY = 133
SNAPSHOT_SYSTEM = "POM"

# A conference's strength is this base minus its mean rank, so that higher is better.
STRENGTH_BASE = 365

# Fill values for a missing seed or rank: one worse than the worst real value.
DEFAULT_TEAM_SEED = 17
DEFAULT_TEAM_RANK = 362

SEQUENCE_LENGTH = 15
HOLDOUT_FRACTION = 0.2
FIELD_SIZE = 64
NUM_TRIALS = 100

# Model inputs, in the order used for both training and scoring.
FEATURES = (
    "adj_win_pct",
    "fg_pct",
    "adj_point_diff",
    "avg_points",
    "avg_opp_points",
    "avg_fgm",
    "avg_fga",
    "avg_to",
    "conf_strength",
    "seed",
    "rank",
)
CHANNELS = ("margin", "points", "conf_strength", "seed", "rank")
