"""Provider time texts to UTC timestamps, as native column expressions.

Every provider writes times its own way. These parsers turn each style into a
``TIMESTAMP``; a text that does not follow its style becomes null instead of
failing the job. The session time zone must be UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names as Twitter writes them; Spark cannot parse a weekday field, so it
# is checked here and stripped before parsing the rest.
_TWITTER_TIME = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"

# The first and last second that a timestamp with a four-digit year can hold.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def twitter_time(text: Column) -> Column:
    """'Mon Jan 01 08:00:00 +0000 2024' to a timestamp; null when it does not parse."""
    return F.when(
        text.rlike(_TWITTER_TIME),
        F.try_to_timestamp(F.substring(text, 5, 1 << 20), F.lit("MMM dd HH:mm:ss Z yyyy")),
    )


def facebook_time(text: Column) -> Column:
    """'2024-06-10T07:49:53+0000' to a timestamp; null when it does not parse."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssZ"))


def iso_time(text: Column) -> Column:
    """ISO-8601 text such as '2023-05-01T08:00:00.000Z' to a timestamp."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}T"), F.try_to_timestamp(text))


def epoch_seconds(seconds: Column) -> Column:
    """Whole epoch seconds (a number, or its decimal text) to a timestamp; null outside the years 1 to 9999."""
    number = seconds.try_cast("bigint")
    return F.timestamp_seconds(F.when(number.between(FIRST_SECOND, LAST_SECOND), number))


def minute_of_day(text: Column) -> Column:
    """'HHmm' to minutes after midnight, '2400' being the day's end; null when it does not parse."""
    return F.when(text.rlike(r"^(([01]\d|2[0-3])[0-5]\d|2400)$"),
                  F.substring(text, 1, 2).try_cast("int") * 60 + F.substring(text, 3, 2).try_cast("int"))
