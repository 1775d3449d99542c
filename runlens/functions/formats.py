"""Human-readable formats for report values, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units of the byte formatter, each 1024 times the previous one.
BYTE_UNITS = ["B", "KB", "MB", "GB", "TB", "PB"]


def fixed(c: Column, decimals: int) -> Column:
    """Fixed-point text with thousands separators (half-even rounding)."""
    return F.format_number(c, decimals)


def fixed_plain(c: Column, decimals: int) -> Column:
    """Fixed-point text without thousands separators."""
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return F.call_function("format_number", c, F.lit(pattern))


def percent(c: Column) -> Column:
    """A share as '35.0%'."""
    return F.concat(fixed_plain(c * 100, 1), F.lit("%"))


def human_bytes(c: Column) -> Column:
    """Bytes divided by 1024 until under 1024 in magnitude, e.g. '2.50 GB'."""
    last = len(BYTE_UNITS) - 1
    expr = F.concat(fixed(c / F.lit(1024.0**last), 2), F.lit(" " + BYTE_UNITS[last]))
    for i in reversed(range(last)):
        scaled = c / F.lit(1024.0**i)
        expr = F.when(F.abs(scaled) < 1024, F.concat(fixed(scaled, 2), F.lit(" " + BYTE_UNITS[i]))).otherwise(expr)
    return F.when(c.isNotNull(), expr)


def duration_text(seconds: Column, whole: bool = False) -> Column:
    """A duration as 'H:MM:SS', '1 day, H:MM:SS' or 'H:MM:SS.ffffff'."""
    micros = F.round(seconds * 1_000_000).cast("bigint")
    if whole:
        micros = micros - F.pmod(micros, F.lit(1_000_000))
    days = F.floor(micros / F.lit(86_400_000_000)).cast("bigint")
    rest = micros - days * F.lit(86_400_000_000)
    h = F.floor(rest / F.lit(3_600_000_000)).cast("bigint")
    m = F.floor(F.pmod(rest, F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("bigint")
    s = F.floor(F.pmod(rest, F.lit(60_000_000)) / F.lit(1_000_000)).cast("bigint")
    us = F.pmod(rest, F.lit(1_000_000))
    clock = F.format_string("%d:%02d:%02d", h, m, s)
    clock = F.when(us != 0, F.concat(clock, F.format_string(".%06d", us))).otherwise(clock)
    day_word = F.when(F.abs(days) == 1, F.lit(" day, ")).otherwise(F.lit(" days, "))
    return F.when(seconds.isNull(), F.lit(None)).when(
        days != 0, F.concat(days.cast("string"), day_word, clock)
    ).otherwise(clock)
