"""Column expressions shared by the operators (JVM-side, codegen friendly)."""

from stockwise.functions.calendar import days_after, iso_week, is_monday, season_of, utc_week_start
from stockwise.functions.numeric import round_half_even, round_half_up, safe_divide
from stockwise.functions.text import strip

__all__ = [
    "days_after",
    "iso_week",
    "is_monday",
    "round_half_even",
    "round_half_up",
    "safe_divide",
    "season_of",
    "strip",
    "utc_week_start",
]
