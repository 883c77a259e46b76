"""Scalar column helpers: unit conversion, labels, recodes and parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import strip_white

# Genre value that means "no genres" in the movie catalog.
NO_GENRES = "(no genres listed)"


def usable_rating(rating: Column) -> Column:
    """True for a whole star value from 1 to 5; null and out-of-range stars are unusable."""
    return rating.isNotNull() & rating.between(1, 5)


def fahrenheit(tenths_celsius: Column) -> Column:
    """Tenths of a degree Celsius to Fahrenheit, exactly: ``(t * 18 + 3200) / 100``.

    The result is a ``decimal(12,2)``; the integer numerator keeps it exact.
    """
    hundredths = (tenths_celsius.cast("long") * 18 + 3200).cast("decimal(12,0)")
    return (hundredths / F.lit(100)).cast("decimal(12,2)")


def truncated_mean(total: str, count: str) -> Column:
    """Integer mean of two aggregated columns (by name), truncated toward zero.

    Uses SQL ``div`` on longs, which is exact at any magnitude.
    """
    return F.expr(f"CAST(`{total}` AS BIGINT) div CAST(`{count}` AS BIGINT)")


def fixed_decimals(value: Column, places: int = 2) -> Column:
    """Report text of a number with exactly ``places`` decimals and no digit grouping."""
    return F.format_string(f"%.{places}f", value.cast("double"))


def zero_padded(value: Column, width: int) -> Column:
    """Report text of an integer left-padded with zeros to ``width`` digits."""
    return F.format_string(f"%0{width}d", value.cast("long"))


def ordinal_label(rank: Column) -> Column:
    """``1-st``, ``2-nd``, ``3-rd``, otherwise ``<rank>-th``."""
    return (
        F.when(rank == 1, F.lit("1-st"))
        .when(rank == 2, F.lit("2-nd"))
        .when(rank == 3, F.lit("3-rd"))
        .otherwise(F.concat(rank.cast("string"), F.lit("-th")))
    )


def title_year(title: Column) -> Column:
    """The four-digit year inside a final ``(YYYY)`` of the trimmed title, else null."""
    year = F.regexp_extract(strip_white(title), r"\((\d{4})\)$", 1)
    return F.when(year != "", year.cast("int"))


def genre_array(genres: Column) -> Column:
    """Pipe-separated genre names as an array in written order; empty for null or
    ``(no genres listed)``."""
    return (
        F.when(genres.isNull() | (genres == NO_GENRES), F.array().cast("array<string>"))
        .otherwise(F.split(genres, r"\|", -1))
    )


# Viewer age bands, youngest first: (label, lowest age in the band).
AGE_BANDS = [
    ("Under 18", None),
    ("18-24", 18),
    ("25-34", 25),
    ("35-44", 35),
    ("45-49", 45),
    ("50-55", 50),
    ("56+", 56),
]


def age_band(age: Column) -> Column:
    """Recode an age into its band label; a null age gives a null band."""
    expr = F.when(age.isNull(), F.lit(None).cast("string"))
    for (label, _), (_, upper) in zip(AGE_BANDS, AGE_BANDS[1:]):
        expr = expr.when(age < upper, F.lit(label))
    return expr.otherwise(F.lit(AGE_BANDS[-1][0]))
