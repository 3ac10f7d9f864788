"""Display names, ages and age bands of account holders."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallyhouse.domain import UNKNOWN_TEXT
from tallyhouse.functions.dates import to_utc

UNKNOWN_NAME = f"{UNKNOWN_TEXT} {UNKNOWN_TEXT}"

# Life stages as (maximum age, age band, name). The last stage has no upper bound.
LIFE_STAGES = (
    (17, "<18", "Children"),
    (24, "18-24", "Young Adults"),
    (34, "25-34", "Early Career"),
    (44, "35-44", "Mid Career / Young Families"),
    (54, "45-54", "Established"),
    (64, "55-64", "Pre-Retirement"),
    (None, "65+", "Retirement / Seniors"),
)

AGE_BANDS = {
    "decade": [
        (-1, UNKNOWN_TEXT),
        *((min_age + 9, f"{min_age}-{min_age + 9}") for min_age in range(0, 70, 10)),
        (None, "70+"),
    ],
    "life_stage": [(max_age, band) for max_age, band, _ in LIFE_STAGES],
    "life_stage_name": [(max_age, name) for max_age, _, name in LIFE_STAGES],
}


def full_name() -> Column:
    """Concatenate the user's first and last name into a display name."""
    return expr("first_name || ' ' || last_name")


def age_in_years(birth_date_col: str, as_of: datetime) -> Column:
    """Return the age in completed years at ``as_of``. A 29 February birthday falls on 1 March in non-leap years."""
    return expr(
        f"int(timestampdiff(YEAR, {birth_date_col}, TIMESTAMP '{to_utc(as_of).isoformat()}'))"
    )


def age_bucket(age_col: str, scheme: str = "decade") -> Column:
    """Map an age column to its band in the given ``AGE_BANDS`` scheme, or to ``N/A`` if the age is null."""
    *closed_bands, (_, open_band) = AGE_BANDS[scheme]
    when_clauses = " ".join(
        f"WHEN {age_col} <= {max_age} THEN '{label}'" for max_age, label in closed_bands
    )
    return expr(
        f"CASE WHEN {age_col} IS NULL THEN '{UNKNOWN_TEXT}' {when_clauses} ELSE '{open_band}' END"
    )
