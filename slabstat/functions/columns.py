"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it runs inside the JVM
and whole-stage code generation; no Python touches rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_DIGITS = r"^[0-9]+$"
# A grade label: one or more ASCII digits, optionally a point and one digit.
GRADE_PATTERN = r"^[0-9]+(\.[0-9])?$"
FOUR_DIGITS = r"^[0-9]{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_match(c, pattern: str) -> Column:
    """True when the whole text matches ``pattern`` (anchored with ``\\z`` so a
    trailing newline never passes, which ``$`` would allow)."""
    p = pattern[:-1] + r"\z" if pattern.endswith("$") else pattern
    return _col(c).rlike(p)


def digits_to_int(c) -> Column:
    """Integer value of an all-ASCII-digit text; NULL for anything else
    (``1,234``, ``-5``, ``+5``, empty)."""
    c = _col(c)
    return F.when(full_match(c, ASCII_DIGITS), c.try_cast("bigint"))


def canonical_year(c) -> Column:
    """Digits written without leading zeros (``0012`` -> ``12``); NULL unless
    the text is all ASCII digits."""
    c = _col(c)
    return F.when(full_match(c, ASCII_DIGITS), F.regexp_replace(c, r"^0+(?=[0-9])", ""))


def grade_value(c) -> Column:
    """Numeric grade of a label: ``10`` and ``10.0`` both give 10.0, so they are
    one grade and sort above 9.5. NULL for labels that are not digits with at
    most one decimal place, or not below 100."""
    c = _col(c)
    v = c.try_cast("decimal(5,1)")
    return F.when(full_match(c, GRADE_PATTERN) & (v < 100), v.cast("decimal(3,1)"))


def four_digit_year(c) -> Column:
    """Integer year of a text that is exactly four ASCII digits in 1800-2100."""
    c = _col(c)
    y = c.try_cast("int")
    return F.when(full_match(c, FOUR_DIGITS) & y.between(1800, 2100), y)


def cert_digits(c) -> Column:
    """Certificate number reduced to its digits (``T-0012`` -> ``0012``)."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def player_key(c) -> Column:
    """Lower-cased player name, untrimmed."""
    return F.lower(_col(c))


def spaced_url(c) -> Column:
    """URL with every ``%20`` turned into a space, so raw-space and escaped
    spellings of one page compare equal."""
    return F.replace(_col(c), F.lit("%20"), F.lit(" "))


def url_host(c) -> Column:
    """The authority of a URL (host and port), as written."""
    return F.regexp_extract(_col(c), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)


def capture_key(url=None, category=None, key=None) -> Column:
    """Cache key of a fetch: md5 of the URL, or ``category:key``."""
    if url is not None:
        return F.md5(_col(url))
    return F.concat_ws(":", _col(category), _col(key))


def month_start(ts) -> Column:
    """First instant of the UTC calendar month."""
    return F.date_trunc("month", _col(ts))


def next_month_start(ts) -> Column:
    return F.add_months(month_start(ts), 1).cast("timestamp")


def month_label(ts) -> Column:
    """``YYYY_MM`` label of the UTC month, the name of a monthly partition."""
    return F.date_format(_col(ts), "yyyy_MM")


def parse_completed(c) -> Column:
    """Completion date text to a UTC timestamp: ``yyyy-MM-dd``,
    ``yyyy-MM-ddTHH:mm:ssZ`` or ``M/d/yyyy`` (one or two digit month and day);
    anything else gives NULL."""
    c = _col(c)
    iso_day = F.when(full_match(c, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                     F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))
    iso_ts = F.when(full_match(c, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"),
                    F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")))
    us_day = F.when(full_match(c, r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
                    F.try_to_timestamp(c, F.lit("M/d/yyyy")))
    return F.coalesce(iso_day, iso_ts, us_day)


def duration_ms(start, end) -> Column:
    """Milliseconds between two timestamps, fractional."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1000.0)


def duration_seconds(start, end) -> Column:
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def hms_text(seconds) -> Column:
    """Seconds as ``H:MM:SS``, truncated, hours unpadded."""
    s = F.floor(_col(seconds)).cast("bigint")
    return F.when(s.isNotNull(), F.format_string("%d:%02d:%02d", F.floor(s / 3600).cast("bigint"),
                                                 F.floor((s % 3600) / 60).cast("bigint"), (s % 60)))


def canonical_json(c) -> Column:
    """JSON text that does not depend on key order: objects are re-emitted with
    sorted keys. Used for content checksums."""
    return F.to_json(F.parse_json(_col(c)))


# Characters that JSON writes with a short escape.
_SHORT_ESCAPES = {34: '\\"', 92: "\\\\", 8: "\\b", 12: "\\f", 10: "\\n", 13: "\\r", 9: "\\t"}
_PLAIN_JSON_TEXT = r"^[\x20\x21\x23-\x5b\x5d-\x7e]*$"


def json_string(c) -> Column:
    """A text as a JSON string literal with printable-ASCII output: quotes,
    backslashes and control characters escaped, and every character outside
    space..tilde (DEL and all non-ASCII) written as ``\\uXXXX`` in lower-case
    hex (surrogate pairs above U+FFFF). Texts that need no escaping take a
    fast path."""
    c = _col(c)

    def esc(ch: Column) -> Column:
        cp = F.ascii(ch)
        off = cp - 0x10000
        chain = None
        for code, text in _SHORT_ESCAPES.items():
            chain = (F.when(cp == code, F.lit(text)) if chain is None
                     else chain.when(cp == code, F.lit(text)))
        return (chain
                .when(cp < 32, F.format_string("\\u%04x", cp))
                .when(cp < 127, ch)
                .when(cp <= 0xFFFF, F.format_string("\\u%04x", cp))
                .otherwise(F.format_string("\\u%04x\\u%04x",
                                           F.lit(0xD800) + F.shiftright(off, 10),
                                           F.lit(0xDC00) + off.bitwiseAND(0x3FF))))

    n = F.char_length(c)
    slow = F.when(n == 0, F.lit("")).otherwise(
        F.array_join(F.transform(F.sequence(F.lit(1), n), lambda i: esc(F.substring(c, i, 1))), ""))
    body = F.when(full_match(c, _PLAIN_JSON_TEXT), c).otherwise(slow)
    return F.concat(F.lit('"'), body, F.lit('"'))


def card_uid(sport, year, set_title, card_name) -> Column:
    """Stable card id: lower-case hex md5 of the JSON array
    ``[sport, year, set_title, card_name]`` written with ``", "`` between
    elements and ASCII-only escapes."""
    parts = [json_string(x) for x in (sport, year, set_title, card_name)]
    return F.md5(F.concat(F.lit("["), F.concat_ws(", ", *parts), F.lit("]")))


def id_from_hex(c, digits: int = 15) -> Column:
    """Integer whose hexadecimal form is the first ``digits`` hex digits of a
    hex text; 15 digits always fit a signed 64-bit id."""
    return F.conv(F.substring(_col(c), 1, digits), 16, 10).cast("bigint")
