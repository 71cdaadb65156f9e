"""Derived labels for fact rows: age bands and geography flags."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each label to its inclusive upper age, in ascending order. The first band starts at age 1.
AGE_BANDS = {
    "17-24": 24,
    "25-34": 34,
    "35-44": 44,
    "45-54": 54,
    "55-64": 64,
    "65+": 120,
}

# Cities that dealers are known to enter in the state column.
CITIES_FILED_AS_STATES = ("Chicago", "Miami")

# The values of geo_flag and state_flag.
CITY_AS_STATE = "City Filed as State"
GEO_CLEAN = "Clean"
NO_STATE, HAS_STATE = "No State", "Has State"


def age_band(
    age_col: str = "customer_age", bands: Mapping[str, int] = AGE_BANDS
) -> Column:
    """Return the age band label, or null if the age is missing, below 1 or above the last band."""
    band = F.when(F.expr(f"{age_col} < 1"), None)
    for label, max_age in bands.items():
        band = band.when(F.expr(f"{age_col} <= {max_age}"), label)
    return band


def geo_flag(
    state_col: str = "state", cities: Sequence[str] = CITIES_FILED_AS_STATES
) -> Column:
    """Flag state values that exactly match one of `cities`. A null state is labelled clean."""
    return F.when(F.col(state_col).isin(*cities), CITY_AS_STATE).otherwise(GEO_CLEAN)


def state_flag(state_col: str = "state") -> Column:
    """Flag rows with a null state."""
    return F.when(F.isnull(state_col), NO_STATE).otherwise(HAS_STATE)
