"""Parse seed codes such as `W16a`: a region, a seed number and an optional play-in suffix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    lit,
    position,
    regexp_extract,
    regexp_substr,
    substring,
    translate,
    trim,
    when,
)

REGIONS = "WXYZ"

# A region's seeds in bracket order, top to bottom; adjacent pairs meet in the first round.
DRAW_ORDER = (1, 16, 8, 9, 5, 12, 4, 13, 6, 11, 3, 14, 7, 10, 2, 15)

DRAW_SLOTS = len(REGIONS) * len(DRAW_ORDER)


def seed_number(code: Column | str) -> Column:
    """Extract the first run of ASCII digits as an INT; null if there is none or it overflows."""
    return regexp_extract(code, "[0-9]+", 0).try_cast("int")


def lacks_digits(code: Column | str) -> Column:
    """Return whether a seed code is null or contains no ASCII digit."""
    return regexp_substr(code, lit("[0-9]")).isNull()


def draw_slot(code: Column | str) -> Column:
    """Return a seed code's zero-based bracket slot, or null if malformed. Case and surrounding spaces are ignored."""
    trimmed = trim(code)
    seed_pattern = "|".join(f"{seed:02d}" for seed in sorted(DRAW_ORDER))
    region = (
        position(
            translate(substring(trimmed, 1, 1), REGIONS.lower(), REGIONS), lit(REGIONS)
        )
        - 1
    )
    offset = (
        array_position(lit(list(DRAW_ORDER)), substring(trimmed, 2, 2).try_cast("int"))
        - 1
    )
    return when(
        trimmed.rlike(rf"(?i)\A[{REGIONS}]({seed_pattern})[ab]?\z"),
        (region * len(DRAW_ORDER) + offset).cast("int"),
    )
