"""Age and age band expressions. An explicit as-of date keeps reruns deterministic."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when

# Published age bands, keyed by lower bound. The last two labels overlap: age 65 is in "65+".
AGE_BANDS = {18: "18-25", 26: "26-35", 36: "36-45", 46: "46-55", 56: "56-65", 65: "65+"}


def age_in_mean_years(dob: str, as_of: date) -> Column:
    """Return the age in whole 365.25-day years. Can lag the calendar birthday by a day."""
    return expr(f"int(floor(datediff(DATE '{as_of}', {dob}) / 365.25D))")


def age_in_calendar_years(dob: str, as_of: date) -> Column:
    """Return the age in completed calendar years, counting a birthday on ``as_of``."""
    is_before_birthday = (
        f"month({dob}) * 100 + day({dob}) > {as_of.month * 100 + as_of.day}"
    )
    return expr(f"{as_of.year} - year({dob}) - int({is_before_birthday})")


def assign_band(value: Column, labels: Mapping[int, str]) -> Column:
    """Return the label of the highest lower bound <= ``value``, or null if there is none."""
    bounds = sorted(labels, reverse=True)
    return coalesce(*(when(value >= bound, labels[bound]) for bound in bounds))
