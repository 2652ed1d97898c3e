"""Column functions for cleaning post texts, labels, dates and clinical codes. All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the post cleaner trims from both ends of a text: at-sign, open bracket, backslash,
# lower-case w, plus and close bracket (the export cleaner passed the pattern "@(\w+)" to a character trim).
STRIP_CHARS = "@(\\w+)"

# An at-sign followed by one or more ASCII word characters.
MENTION_PATTERN = r"@[A-Za-z0-9_]+"

# Maximal runs of Unicode letters and digits: the words of word mode.
WORD_PATTERN = r"[\p{L}\p{N}]+"

# English day and month abbreviations of the export's date layout, e.g. 'Mon Apr 06 22:19:45 2009'.
DAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_DATE_PATTERN = (
    "^(" + "|".join(DAY_NAMES) + ") (" + "|".join(MONTH_NAMES) + r") ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) ([0-9]{4})$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def clean_text(text, mode: str = "strip") -> Column:
    """Clean a post text.

    ``strip`` trims any of the characters ``@ ( \\ w + )`` from both ends, repeatedly, which is what the export
    cleaner did. ``mentions`` deletes every ``@handle`` wherever it stands, which is what it meant to do.
    """
    text = _col(text)
    if mode == "strip":
        return F.btrim(text, F.lit(STRIP_CHARS))
    if mode == "mentions":
        return F.regexp_replace(text, F.lit(MENTION_PATTERN), F.lit(""))
    raise ValueError(f"unknown clean mode {mode!r}")


def recode_label(label, mapping: dict[int, int] | None = None) -> Column:
    """Map raw labels, by default 4 to 1; every other value, null included, passes through."""
    label = _col(label)
    mapping = {4: 1} if mapping is None else mapping
    out = None
    for raw, new in mapping.items():
        cond = label == F.lit(raw)
        out = F.when(cond, F.lit(new).cast("bigint")) if out is None else out.when(cond, F.lit(new).cast("bigint"))
    return label if out is None else out.otherwise(label)


def delete_first(text, literal: str) -> Column:
    """Delete the first occurrence of ``literal`` from ``text``."""
    text = _col(text)
    at = F.instr(text, literal)
    head = text.substr(F.lit(1), at - F.lit(1))
    tail = text.substr(at + F.lit(len(literal)), F.length(text) + F.lit(1))
    return F.when(at > 0, F.concat(head, tail)).otherwise(text)


def parse_event_time(date, zone_literal: str = "PDT ") -> Column:
    """Parse an export date into a wall-clock ``timestamp_ntz``; null when it does not parse.

    The zone text is deleted without any conversion, so only dates carrying ``zone_literal`` (or none) parse.
    The day name must name the date's weekday. Out-of-range fields give null rather than an error.
    """

    # The layout is fixed-width once it matches: 'Mon Apr 06 22:19:45 2009'.
    def timestamp(rest: Column) -> Column:
        month = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.substring(rest, 5, 3)).cast("int")
        day, hour, minute, second = (F.substring(rest, start, 2).cast("int") for start in (9, 12, 15, 18))
        ts = F.try_make_timestamp_ntz(F.substring(rest, 21, 4).cast("int"), month, day, hour, minute, second)
        return F.when(rest.rlike(_DATE_PATTERN), ts)

    def checked(rest: Column) -> Column:
        return _once(timestamp(rest), lambda ts: F.when(F.date_format(ts, "EEE") == F.substring(rest, 1, 3), ts))

    return _once(delete_first(date, zone_literal), checked)


def whole_seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, truncating any fraction."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def days_since(start, end) -> Column:
    """Whole seconds between two timestamps expressed as fractional days."""
    return whole_seconds_between(start, end).cast("double") / F.lit(86400.0)


def normalize_code(code) -> Column:
    """Trim and lower-case a clinical code; blank or null gives null."""
    norm = F.lower(F.regexp_replace(_col(code), r"^\s+|\s+$", ""))
    return F.when(F.length(norm) > 0, norm)


def words(text) -> Column:
    """Word-mode split: lower-cased runs of Unicode letters and digits, in order."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_PATTERN), F.lit(0))
