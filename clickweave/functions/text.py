"""String expressions that follow the JVM behaviour the click jobs were written against."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_split_tokens(line) -> Column:
    """Tokens of a line split at every single space (U+0020), as Java's ``split(" ")``.

    Trailing empty tokens are dropped, leading and inner ones kept; an empty
    line gives one empty token and a line of only spaces gives none.  Tabs and
    other white space stay inside tokens; nothing is folded or trimmed.
    """
    line = _col(line)
    body = F.rtrim(line)  # rtrim strips only U+0020
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(body == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(body, " ", -1))
    )


def java_string_hash(s) -> Column:
    """Java's ``String.hashCode``: h = 31 * h + unit over UTF-16 code units, signed 32-bit.

    Computed with built-in expressions over code points: a code point above
    U+FFFF contributes its two surrogate units.  Folded modulo 2^32, then
    re-signed.  Null stays null.
    """
    s = _col(s)
    points = F.transform(F.sequence(F.lit(1), F.char_length(s)),
                         lambda i: F.ascii(F.substring(s, i, F.lit(1))))
    m = F.lit(4294967296)

    def step(h, c):
        high = F.lit(55296) + F.floor((c - 65536) / 1024).cast("bigint")
        low = F.lit(56320) + F.pmod(c - 65536, F.lit(1024))
        return F.when(c < 65536, F.pmod(h * 31 + c, m)).otherwise(
            F.pmod(h * 961 + high * 31 + low, m))

    folded = F.aggregate(points, F.lit(0).cast("bigint"), step)
    signed = F.pmod(folded + F.lit(2147483648), m) - F.lit(2147483648)
    return F.when(s.isNull(), F.lit(None)).otherwise(signed).cast("int")


def millis_fraction_text(ts_ms) -> Column:
    """Milliseconds of an epoch-ms value without trailing zeros, keeping at least one digit."""
    ms = F.lpad(F.pmod(_col(ts_ms), F.lit(1000)).cast("string"), 3, "0")
    return F.regexp_replace(ms, "0{1,2}$", "")


def timestamp_text(ts_ms) -> Column:
    """Epoch ms as UTC ``yyyy-MM-dd HH:mm:ss.f`` with the fraction as in ``java.sql.Timestamp``.

    1000 gives ``1970-01-01 00:00:01.0``; 3500 ends in ``03.5`` and 1230 in ``01.23``.
    The session time zone must be UTC (see ``clickweave.session.ensure_utc``).
    """
    ts_ms = _col(ts_ms)
    return F.concat(
        F.date_format(F.timestamp_millis(ts_ms), "yyyy-MM-dd HH:mm:ss."),
        millis_fraction_text(ts_ms),
    )


def null_text(c) -> Column:
    """A string value, or the four letters ``null`` when it is null (Java string concatenation)."""
    return F.coalesce(_col(c), F.lit("null"))


def event_line(user, url, ts_ms) -> Column:
    """A click rendered as ``Event{user='U', url='R', timestamp=T}``; quotes are not escaped."""
    return F.concat(
        F.lit("Event{user='"), null_text(user),
        F.lit("', url='"), null_text(url),
        F.lit("', timestamp="), null_text(timestamp_text(ts_ms)),
        F.lit("}"),
    )


def hour_bucket(ts_ms, pattern: str = "yyyy-MM-dd--HH") -> Column:
    """UTC hour of an epoch-ms value as text, for hour-bucketed output folders."""
    return F.date_format(F.timestamp_millis(_col(ts_ms)), pattern)


def window_report_line(start_ms, end_ms, users, pv) -> Column:
    """A window's visitors and views as the labelled report line of the click demos.

    ``时间段: S~E UV：[u1, u2] PV: n``; the colon after UV is the full-width U+FF1A.
    """
    return F.concat(
        F.lit("时间段: "), timestamp_text(start_ms), F.lit("~"), timestamp_text(end_ms),
        F.lit(" UV：["), F.array_join(_col(users), ", "), F.lit("] PV: "),
        _col(pv).cast("string"),
    )
