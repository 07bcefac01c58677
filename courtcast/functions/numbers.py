"""Fragments of Spark SQL for expressions that are generated once per feature."""

ZERO_TOLERANCE = 1e-9


def double_literal(value: float) -> str:
    """Format a value as a Spark SQL double literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def snap_to_zero(expression: str) -> str:
    """Build SQL that sets near-zero results to 0, so that floating-point error cannot make equal values differ."""
    return f"if(abs({expression}) < {double_literal(ZERO_TOLERANCE)}, 0, {expression})"
