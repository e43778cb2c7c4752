"""Rating, band and rounding expressions.

A term's rating is the logistic of twice its mean score: with score sum s over
n mentions, rating = 1 / (1 + exp(-2 s / n)). 0.5 is neutral, and
rating(-s, n) = 1 - rating(s, n). It is not a mean of per-post values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dashboard colour bands, on the unrounded rating:
# danger <= 0.2 < warning <= 0.4 < info < 0.6 <= success.
BAND_DANGER_MAX = 0.2
BAND_WARNING_MAX = 0.4
BAND_INFO_BELOW = 0.6
BANDS = ("danger", "warning", "info", "success")


def sigmoid_rating(score_sum: Column | str, mentions: Column | str) -> Column:
    s = _col(score_sum).cast("double")
    n = _col(mentions).cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * s / n))


def rating_band(rating: Column | str) -> Column:
    r = _col(rating)
    return (
        F.when(r <= BAND_DANGER_MAX, "danger")
        .when(r <= BAND_WARNING_MAX, "warning")
        .when(r < BAND_INFO_BELOW, "info")
        .when(r.isNotNull(), "success")
    )


def round_half_away(value: Column | str, digits: int) -> Column:
    """Round half away from zero on the shortest decimal form of a double."""
    return F.round(_col(value), digits)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


US_PER_HOUR = 3_600_000_000
US_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(US_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the UTC hour holding an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(US_PER_HOUR)).cast("bigint") * F.lit(US_PER_HOUR))


def instant_micros(value) -> int | None:
    """Epoch microseconds of a datetime (naive means UTC) or of an int already in microseconds."""
    import datetime as dt

    if value is None or isinstance(value, int):
        return value
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant(us: int | None) -> Column:
    """A timestamp literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(us).cast("bigint"))
