"""Column-to-column functions: text parsing, flags, scaling and scoring."""

from holdwise.functions.text import (
    extract_year,
    flag_differs,
    flag_equals,
    number_text,
    parse_nonnegative,
    parse_number,
)
from holdwise.functions.scoring import (
    change_probability,
    join_names,
    scale_fixed,
    transition_hold_probability,
)

__all__ = [
    "change_probability",
    "extract_year",
    "flag_differs",
    "flag_equals",
    "join_names",
    "number_text",
    "parse_nonnegative",
    "parse_number",
    "scale_fixed",
    "transition_hold_probability",
]
