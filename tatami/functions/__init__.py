"""Column expressions used across the library. All run inside the JVM, in codegen."""

from tatami.functions.methods import (
    NON_FINISH_METHODS,
    NON_FINISH_PREFIXES,
    finish_or_unrecorded,
    is_finish,
    is_recorded_finish,
)
from tatami.functions.numbers import (
    is_padded_digits,
    padded_digits_to,
    percent,
    trimmed_text,
    zero_filled,
)
from tatami.functions.results import invert_result, is_method_win, is_win
from tatami.functions.text import (
    UNKNOWN_NAME,
    absolute_url,
    full_name,
    normalize_opponent,
)

__all__ = [
    "NON_FINISH_METHODS",
    "NON_FINISH_PREFIXES",
    "UNKNOWN_NAME",
    "absolute_url",
    "finish_or_unrecorded",
    "full_name",
    "invert_result",
    "is_finish",
    "is_method_win",
    "is_padded_digits",
    "is_recorded_finish",
    "is_win",
    "normalize_opponent",
    "padded_digits_to",
    "percent",
    "trimmed_text",
    "zero_filled",
]
