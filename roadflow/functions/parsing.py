"""Text-to-value parsing as Column expressions.

Every parser returns NULL for text it does not accept instead of failing the
job, whatever the session's ANSI setting: it checks the text's form with a
regular expression first and then uses ``try_cast``, so the result does not
depend on the session time zone either.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms accepted as numbers (after surrounding blanks are trimmed). They end with \z, as $ also matches before a last line break.
WHOLE_NUMBER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
SPECIAL_NUMBER_PATTERN = r"(?i)\A[+-]?(nan|inf|infinity)\z"

# 'MM/dd/yyyy hh:mm:ss AM' with a 12-hour clock, every field zero-padded.
US_TIME_PATTERN = (
    r"\A(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/([0-9]{4}) "
    r"(0[1-9]|1[0-2]):([0-5][0-9]):([0-5][0-9]) (AM|PM)\z"
)

# Local ISO-8601 date-time with minutes and optional seconds, no zone.
ISO_MINUTE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c, type_name: str = "bigint") -> Column:
    """Text read as a whole number; blanks around it are ignored, '12.7' is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast(type_name))


def number(c) -> Column:
    """Text read as a double; 'NaN' and 'Infinity' are read, 'x' or '' are NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN) | t.rlike(SPECIAL_NUMBER_PATTERN), t.try_cast("double"))


def parse_us_time(c) -> Column:
    """Parse 'MM/dd/yyyy hh:mm:ss AM|PM' into a TIMESTAMP_NTZ wall-clock time.

    12:xx AM is 00:xx and 12:xx PM is 12:xx. Any other form, or an impossible
    date such as 02/30, gives NULL. No time zone is applied.
    """
    s = _col(c)

    # Once the form is checked every field sits at a fixed position.
    def part(pos, n):
        return F.substring(s, pos, n)

    hour24 = F.pmod(part(12, 2).cast("int"), F.lit(12)) + F.when(part(21, 2) == "PM", 12).otherwise(0)
    iso = F.format_string("%s-%s-%s %02d:%s:%s", part(7, 4), part(1, 2), part(4, 2), hour24, part(15, 2), part(18, 2))
    return F.when(s.rlike(US_TIME_PATTERN), iso.try_cast("timestamp_ntz"))


def parse_iso_local(c) -> Column:
    """Parse 'yyyy-MM-ddTHH:mm' with optional ':ss' into TIMESTAMP_NTZ, else NULL."""
    s = _col(c)
    return F.when(s.rlike(ISO_MINUTE_PATTERN), F.replace(s, F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz"))


def format_iso(c, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format a timestamp as text."""
    return F.date_format(_col(c), pattern)
