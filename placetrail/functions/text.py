"""Small text builders shared by the Foursquare and Twitter jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column, last: Column) -> Column:
    """First name, a space and last name; the first name alone when there is no last name."""
    return F.when(last.isNull(), first).otherwise(F.concat(first, F.lit(" "), last))


def photo_url(prefix: Column, suffix: Column) -> Column:
    """Prefix immediately followed by suffix; null when either is null."""
    return F.concat(prefix, suffix)


def hashtag_texts(hashtags: Column) -> Column:
    """Texts of a hashtag list, in order with repeats; an empty array when the list is null."""
    return F.coalesce(F.transform(hashtags, lambda h: h.getField("text")), F.array().cast("array<string>"))


def is_blank(text: Column) -> Column:
    return text.isNull() | (F.trim(text) == "")


def normalized(text: Column) -> Column:
    """Trimmed, lower-cased text, used to match keywords with gazetteer names."""
    return F.lower(F.trim(text))
