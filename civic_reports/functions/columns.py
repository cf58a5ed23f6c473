"""Column functions: parsing, trimming, rounding and display text.

All of them build native Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civic_reports import rules

# The export time format: day.month.year, hour:minute:second, one- or two-digit fields.
CREATED_AT_PATTERN = "d.M.yyyy, H:m:s"
CREATED_AT_SHAPE = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}, [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"

# The Unicode white-space characters (tabs, no-break and typographic spaces included), trimmed
# from both ends of a text by ``strip_ws``.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim Unicode white space at both ends; null stays null."""
    return F.trim(col(c), F.lit(WHITE_SPACE))


def parse_created(c: Column | str) -> Column:
    """Parse export time text such as ``15.09.2025, 07:03:00`` or ``5.9.2025, 7:3:0``.

    Text of another shape, an impossible calendar date or an out-of-range time gives null.
    """
    c = col(c)
    return F.when(c.rlike(CREATED_AT_SHAPE), F.try_to_timestamp(c, F.lit(CREATED_AT_PATTERN)))


def first_part(c: Column | str) -> Column:
    """Text before the first comma, trimmed."""
    return strip_ws(F.substring_index(col(c), ",", 1))


def round_half_even(c: Column | str, places: int = 0) -> Column:
    """Round a double half to even at ``places`` decimals, computed as ``rint(x * 10^p) / 10^p``."""
    if places == 0:
        return F.rint(col(c))
    scale = float(10 ** places)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def whole_percent_change(prev: Column | str, curr: Column | str) -> Column:
    """The change in percent of prev, rounded half to even; null when prev is 0.

    There is one division, after multiplying, so that exact halves stay exact.
    """
    prev, curr = col(prev), col(curr)
    ratio = F.try_divide((curr - prev).cast("double") * F.lit(100.0), prev.cast("double"))
    return F.rint(ratio).cast("long")


def headline_percent_change(prev: Column | str, curr: Column | str) -> Column:
    """Whole-percent change that never shows 0 for a real change.

    A change that rounds to 0 becomes 1 or -1 by its sign; no change is 0; a zero baseline is null.
    """
    prev, curr = col(prev), col(curr)
    rounded = whole_percent_change(prev, curr)
    return (F.when(prev == 0, F.lit(None).cast("long"))
            .when(curr == prev, F.lit(0).cast("long"))
            .when(rounded == 0, F.when(curr > prev, F.lit(1)).otherwise(F.lit(-1)).cast("long"))
            .otherwise(rounded))


def segment_of(object_type: Column | str) -> Column:
    """Apartment-block segment: МКД when the object type is exactly МКД, else ``other`` (null too)."""
    return F.when(col(object_type) == F.lit(rules.APARTMENT_BLOCK), F.lit(rules.APARTMENT_BLOCK)).otherwise(
        F.lit(rules.SEGMENT_OTHER))


def format_count(c: Column | str) -> Column:
    """Integer with space-separated thousands: 1234567 -> ``1 234 567``."""
    return F.translate(F.format_number(col(c), 0), ",", " ")


def format_decimal(c: Column | str, places: int = 2, suffix: str = "") -> Column:
    """Fixed decimals with a decimal comma and no thousands separator: 2.675 -> ``2,67``."""
    text = F.translate(F.regexp_replace(F.format_number(col(c), places), ",", ""), ".", ",")
    return F.concat(text, F.lit(suffix)) if suffix else text


def trend_label(text: Column | str, delta: Column | str, zero_up: bool = False) -> Column:
    """Prefix ↗ for a positive delta and ↘ for a negative one; zero gets ↗ only when ``zero_up``."""
    delta = col(delta)
    up = (delta >= 0) if zero_up else (delta > 0)
    return (F.when(up, F.concat(F.lit("↗"), col(text)))
            .when(delta < 0, F.concat(F.lit("↘"), col(text)))
            .otherwise(col(text)))


def short_org_name(c: Column | str) -> Column:
    """Display label from the text in «…»: words capitalised except район/района; null without «…»."""
    inner = F.regexp_extract(col(c), "«([^»]*)»", 1)
    has_pair = col(c).rlike("«[^»]*»")
    words = F.split(F.trim(F.lower(inner)), r"(?U)\s+")
    keep_lower = F.array(*[F.lit(w) for w in rules.LABEL_LOWER_WORDS])
    capitalised = F.transform(
        F.filter(words, lambda w: w != F.lit("")),
        lambda w: F.when(F.array_contains(keep_lower, w), w).otherwise(
            F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, F.lit(2), F.char_length(w)))),
    )
    return F.when(has_pair, F.array_join(capitalised, " "))


def serial_day(c: Column | str) -> Column:
    """Spreadsheet serial day number: days since 1899-12-30."""
    return F.datediff(col(c), F.lit("1899-12-30").cast("date"))


def from_serial_day(c: Column | str) -> Column:
    """Inverse of :func:`serial_day`, for date cells of spreadsheet exports."""
    return F.date_add(F.lit("1899-12-30").cast("date"), col(c).cast("int"))


def shift_start(ts: Column | str) -> Column:
    """First instant of the shift holding ``ts``: 08:00 for the day shift, 17:00 for the night shift.

    Night shifts run 17:00 to 08:00 of the next date, so times before 08:00 belong to the shift
    that started at 17:00 the day before.  Intervals are half-open.
    """
    ts = col(ts)
    day = F.to_date(ts)
    hour = F.hour(ts)
    day_start = rules.DAY_SHIFT_START_HOUR
    night_start = rules.NIGHT_SHIFT_START_HOUR
    start_day = F.when(hour < day_start, F.date_sub(day, 1)).otherwise(day)
    start_hour = F.when((hour >= day_start) & (hour < night_start), F.lit(day_start)).otherwise(F.lit(night_start))
    return F.make_timestamp_ntz(F.year(start_day), F.month(start_day), F.dayofmonth(start_day), start_hour,
                                F.lit(0), F.lit(0)).cast("timestamp")


def period_labels(report_date: Column | str) -> Column:
    """Labels of a weekly report dated d: whole range d-14..d-1 and current range d-8..d-1."""
    d = col(report_date)
    fmt = "dd.MM.yyyy"
    whole = F.concat_ws(" - ", F.date_format(F.date_sub(d, 14), fmt), F.date_format(F.date_sub(d, 1), fmt))
    current = F.concat_ws(" - ", F.date_format(F.date_sub(d, 8), fmt), F.date_format(F.date_sub(d, 1), fmt))
    return F.struct(whole.alias("whole"), current.alias("current"))


def shift_bounds(report_date: Column | str, morning: bool) -> Column:
    """Bounds of the shift a report covers: morning is 17:00 the day before to 08:00, evening 08:00-17:00."""
    d = col(report_date)

    def at(day, hour):
        return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(hour), F.lit(0),
                                    F.lit(0)).cast("timestamp")

    if morning:
        return F.struct(at(F.date_sub(d, 1), rules.NIGHT_SHIFT_START_HOUR).alias("start"),
                        at(d, rules.DAY_SHIFT_START_HOUR).alias("end"))
    return F.struct(at(d, rules.DAY_SHIFT_START_HOUR).alias("start"), at(d, rules.NIGHT_SHIFT_START_HOUR).alias("end"))
