"""Column expressions: line splitting, field access, cleaning and keys."""
from dugout.functions.fields import (
    bare,
    field,
    game_key,
    is_digits,
    line_check,
    names_game,
    reason_name,
    split_line,
    squeeze,
    strip_cr,
    token_bag,
    trim_space,
)

__all__ = [
    "bare",
    "field",
    "game_key",
    "is_digits",
    "line_check",
    "names_game",
    "reason_name",
    "split_line",
    "squeeze",
    "strip_cr",
    "token_bag",
    "trim_space",
]
