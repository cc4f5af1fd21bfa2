"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from innkeep.schemas import SUM_MONEY

# Booking states that hold a room.
ACTIVE_STATUSES = ("booked", "checked_in")

# Staff roles, as stored: director, manager, receptionist.
DIRECTOR = "Giám đốc"
MANAGER = "Quản lý"
RECEPTIONIST = "Lễ tân"
STAFF_ROLES = (DIRECTOR, MANAGER, RECEPTIONIST)
CUSTOMER_ROLE = "customer"

# Country names derived from phone prefixes (United States, Japan, Korea,
# Vietnam) and the catch-all label "other" used by the nationality chart.
COUNTRY_US = "Hoa Kỳ"
COUNTRY_JP = "Nhật Bản"
COUNTRY_KR = "Hàn Quốc"
COUNTRY_VN = "Việt Nam"
COUNTRY_OTHER = "Khác"

# White space stripped by a JavaScript-style trim: ASCII spaces, all Unicode
# separators and the byte-order mark.
_WS = "[\\s\\p{Z}\\x{FEFF}]"
_TRIM_PATTERN = f"^{_WS}+|{_WS}+$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stay_end(check_in="check_in", check_out="check_out") -> Column:
    """End of a stay: the check-out day, or one day after check-in when open-ended."""
    return F.coalesce(col(check_out), F.date_add(col(check_in), 1))


def is_active(status="status") -> Column:
    return col(status).isin(*ACTIVE_STATUSES)


def overlaps(start_a, end_a, start_b, end_b) -> Column:
    """Half-open intervals clash when each starts before the other ends."""
    return (col(start_a) < col(end_b)) & (col(end_a) > col(start_b))


def ws_trim(c) -> Column:
    """Trim leading and trailing white space, Unicode separators included."""
    return F.regexp_replace(col(c), _TRIM_PATTERN, "")


def norm_text(c) -> Column:
    """Trimmed, lower-cased text with NULL read as the empty string."""
    return F.lower(ws_trim(F.coalesce(col(c), F.lit(""))))


def blank(c) -> Column:
    """NULL or the empty string (the falsy strings of the request bodies)."""
    return col(c).isNull() | (col(c) == "")


def email_key(c) -> Column:
    return F.lower(ws_trim(col(c)))


def pct_half_up(num, den) -> Column:
    """floor(num / den * 100 + 0.5) in double precision; NULL when den is 0."""
    ratio = F.try_divide(col(num).cast("double"), col(den).cast("double"))
    return F.floor(ratio * F.lit(100.0) + F.lit(0.5)).cast("int")


def month_label(c) -> Column:
    """'MM/yyyy' label of the month holding ``c``."""
    return F.date_format(col(c), "MM/yyyy")


def money_sum(c) -> Column:
    return F.sum(col(c)).cast(SUM_MONEY)


def money_sum0(c) -> Column:
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(SUM_MONEY)


def country_from_phone(phone="phone") -> Column:
    """Country stored for a customer, read from the phone as stored."""
    p = col(phone)
    return (F.when(p.startswith("+1"), F.lit(COUNTRY_US))
            .when(p.startswith("+81"), F.lit(COUNTRY_JP))
            .when(p.startswith("+82"), F.lit(COUNTRY_KR))
            .otherwise(F.lit(COUNTRY_VN)))


def nationality_from_phone(phone="phone") -> Column:
    """Nationality label of the dashboard chart, read from the phone as stored."""
    p = col(phone)
    return (F.when(p.startswith("+84") | p.startswith("0"), F.lit(COUNTRY_VN))
            .when(p.startswith("+1"), F.lit(COUNTRY_US))
            .when(p.startswith("+81"), F.lit(COUNTRY_JP))
            .when(p.startswith("+82"), F.lit(COUNTRY_KR))
            .otherwise(F.lit(COUNTRY_OTHER)))


def first_error(*checks) -> Column:
    """The code of the first failing check; each check is (failed, code)."""
    out = None
    for failed, code in checks:
        cond = F.coalesce(failed, F.lit(False))
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out.otherwise(F.lit(None).cast("string"))


def days_between(start, end) -> Column:
    return F.datediff(col(end), col(start))


def nights_or_one(start, end) -> Column:
    """max(1, days from start to end)."""
    return F.greatest(F.lit(1), days_between(start, end)).cast("int")


def wall_hour(c) -> Column:
    """Start of the hour of a wall-clock timestamp, independent of the session zone."""
    t = col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0),
                                F.lit(0))


def wall_instant(c) -> Column:
    """A wall-clock timestamp read as if it were UTC: a zone-free instant for
    watermarks and time differences (no daylight-saving gaps or repeats)."""
    t = col(c)
    return F.make_timestamp(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t),
                            F.date_part(F.lit("SECOND"), t), F.lit("UTC"))
