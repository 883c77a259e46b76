"""Column expressions shared by the jobs.  Every helper returns a ``Column`` built from
Spark's built-in functions, so it stays inside whole-stage code generation."""

from quarry.functions.text import (
    hashtags,
    normalized_tokens,
    space_tokens,
    strip_white,
)
from quarry.functions.values import (
    age_band,
    fahrenheit,
    fixed_decimals,
    genre_array,
    ordinal_label,
    title_year,
    truncated_mean,
    usable_rating,
    zero_padded,
)

__all__ = [
    "age_band",
    "fahrenheit",
    "fixed_decimals",
    "genre_array",
    "hashtags",
    "normalized_tokens",
    "ordinal_label",
    "space_tokens",
    "strip_white",
    "title_year",
    "truncated_mean",
    "usable_rating",
    "zero_padded",
]
