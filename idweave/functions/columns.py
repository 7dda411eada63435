"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source systems that fill crosswalk slots: defense, corporate and profile ids.
CROSSWALK_SOURCES = (5667, 6061, 6722)
# Source whose links carry the EDIPI used by the caregiver owner lookup.
DEFENSE_SOURCE = 5667
# Institution codes and the crosswalk slot each one fills, in merge order.
SLOT_CODES = (("participant_id", "200CORP"), ("edipi", "200DOD"),
              ("va_profile_id", "200VETS"))
# Operation codes of a live link version (insert, update).
LIVE_OPS = ("I", "U")
# Caregiver statuses that stay eligible whatever the benefits end date.
ALWAYS_ELIGIBLE_STATUSES = ("Approved", "Pending Revocation/Discharge")
# Applicant type whose events update the caregiver status table.
PRIMARY_CAREGIVER = "Primary Caregiver"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_active(code="ActiveMergedIdentifierCode") -> Column:
    """Active identifier: code exactly ``A`` or NULL."""
    c = col(code)
    return c.isNull() | (c == F.lit("A"))


def is_live_op(op="OpCode") -> Column:
    """Operation code ``I`` or ``U``; NULL is not live."""
    return F.coalesce(col(op).isin(*LIVE_OPS), F.lit(False))


def is_live_link(code="ActiveMergedIdentifierCode", op="OpCode") -> Column:
    return is_active(code) & is_live_op(op)


def id_prefix(c, n: int = 10) -> Column:
    """First ``n`` characters of a long-form person id (NULL stays NULL)."""
    return F.substring(col(c), 1, n)


def zero_pad3(c) -> Column:
    """Number as decimal text, left-padded with ``0`` and cut to 3 characters.

    70 gives ``070``, 1000 gives ``100``; NULL stays NULL.
    """
    return F.lpad(col(c).cast("string"), 3, "0")


def eligible(status, end_date, as_of) -> Column:
    """Status always eligible, or benefits end on/after ``as_of`` or never."""
    s, e = col(status), col(end_date)
    return F.coalesce(
        s.isin(*ALWAYS_ELIGIBLE_STATUSES) | e.isNull() | (e >= date_lit(as_of)),
        F.lit(False))


def date_lit(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def ts_lit(value) -> Column:
    """A timestamp literal from ``datetime``, ISO text or a Column.

    Text and naive datetimes are read as UTC whatever the session time zone,
    since every time in the feeds is a UTC instant.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(f"{value}+00:00").cast("timestamp")


def int_id(c) -> Column:
    """Identifier text compared as an integer.

    Blanks are trimmed and leading zeros do not matter; text that is not a
    plain run of digits (or overflows 64 bits) becomes NULL and matches
    nothing.  Integer columns pass through as ``bigint``.
    """
    c = col(c)
    trimmed = F.trim(c.cast("string"))
    return F.when(trimmed.rlike(r"^[0-9]+$"), trimmed.try_cast("bigint"))


def typed_null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


def ascii_digits(c, n: int) -> Column:
    """Exactly ``n`` ASCII digits."""
    return F.coalesce(col(c).rlike(rf"^[0-9]{{{n}}}\z"), F.lit(False))


def long_person_id_form(c) -> Column:
    """Long person id: 10 ASCII digits, upper-case ``V``, 6 ASCII digits."""
    return F.coalesce(col(c).rlike(r"^[0-9]{10}V[0-9]{6}\z"), F.lit(False))


def has_outer_whitespace(c) -> Column:
    """Text with leading or trailing white space, Unicode spaces included."""
    return F.coalesce(col(c).rlike(r"(?U)(^\s|\s$)"), F.lit(False))


def month_start(ts) -> Column:
    """First day (UTC) of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(col(ts)), "month")


def epoch_millis_to_ts(c) -> Column:
    return F.timestamp_millis(col(c))
