"""Shared column expressions: time parsing, day keys, exact money sums, phones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Canonical phone: '01' then nine digits, not all zeros after the prefix.
VALID_PHONE_PATTERN = r"^01[0-9]{9}$"
ALL_ZERO_PHONE = "01000000000"

# Salt of the phone tokens served to analysts.
PHONE_TOKEN_SALT = "telco-salt-01"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(c="timestamp") -> Column:
    """Payload time as TIMESTAMP; NULL when it does not parse as yyyy-MM-dd HH:mm:ss."""
    return F.try_to_timestamp(col_(c), F.lit(EVENT_TIME_FORMAT))


def event_day(c="timestamp") -> Column:
    """Calendar day of the payload time; NULL when the time does not parse."""
    return F.to_date(event_time(c))


def date_key(day: Column) -> Column:
    """MD5 of the day as yyyy-MM-dd, lowercase hex; NULL for a NULL day."""
    return F.md5(F.date_format(day, "yyyy-MM-dd"))


def cents(c) -> Column:
    """A two-place money value as an exact decimal, for sums that must not drift."""
    return col_(c).cast("decimal(18,2)")


def money_sum(c) -> Column:
    """Exact sum of two-place amounts, returned as double; NULL if all are NULL."""
    return F.sum(cents(c)).cast("double")


def money_total(c) -> Column:
    """Exact sum of two-place amounts, 0 when there is nothing to add."""
    return F.coalesce(F.sum(cents(c)), F.lit(0).cast("decimal(28,2)")).cast("double")


def normalise_phone(c) -> Column:
    """Trim blanks, then a leading '+20' becomes '0'."""
    trimmed = F.trim(col_(c))
    return F.when(trimmed.startswith("+20"), F.concat(F.lit("0"), F.substring(trimmed, 4, 1 << 20))).otherwise(
        trimmed
    )


def is_valid_phone(normalised: Column) -> Column:
    """True when the normalised phone is '01' plus nine digits, not all zeros."""
    return F.coalesce(
        normalised.rlike(VALID_PHONE_PATTERN) & (normalised != F.lit(ALL_ZERO_PHONE)), F.lit(False)
    )


def customer_id(c) -> Column:
    """Canonical customer id of a raw phone, NULL when it is not valid."""
    n = normalise_phone(c)
    return F.when(is_valid_phone(n), n)


def phone_token(c) -> Column:
    """Salted SHA-256 token of a phone number; NULL stays NULL."""
    return F.sha2(F.concat(F.lit(PHONE_TOKEN_SALT), col_(c)), 256)


def risk_band(score) -> Column:
    """Risk band: NULL or 0 low, 1-30 medium, 31-70 high, 71 and above critical."""
    s = col_(score)
    return (
        F.when(s.isNull() | (s <= 0), "low")
        .when(s <= 30, "medium")
        .when(s <= 70, "high")
        .otherwise("critical")
    )


def status_is(c, value: str) -> Column:
    """Status comparison that ignores case and surrounding blanks."""
    return F.lower(F.trim(col_(c))) == F.lit(value)


def exact_mean(c) -> Column:
    """Mean of two-place values as an exact decimal quotient, returned as double."""
    return (F.sum(cents(c)) / F.count(col_(c))).cast("double")
