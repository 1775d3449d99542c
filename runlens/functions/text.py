"""Text rules for log lines: cleaning, severity, trouble signals, signatures.

Java regular expressions differ from Python's in two ways that matter here:
``\\d``/``\\b``/``\\s`` are ASCII-only and ``.`` stops at ``\\r``.  Every pattern is
therefore prefixed with ``(?U)`` (Unicode classes) and ``(?d)`` (only ``\\n`` ends a
line), so a pattern means what it means in the log producer's own tooling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNICODE = "(?U)(?d)"

# ANSI colour codes as dbt writes them, with or without the escape byte.
ANSI_COLOUR = UNICODE + r"\x1b\[[0-9;]*m|\[\d+m"

# Severity words of log4j lines; the leftmost whole word wins.
LEVEL = UNICODE + r"\b(ERROR|WARN|INFO)\b"

# Spark scheduler lines for finished or failed jobs and stages.  Spark 3 writes
# seconds ("took 1.2 s"), Spark 4 milliseconds ("took 67.7 ms").
JOB_LINE = UNICODE + r"Job (\d+) (finished|failed): (.*?),? took ([\d.]+) (s|ms)"
STAGE_LINE = UNICODE + r"(ShuffleMapStage|ResultStage|Stage) (\d+) \((.*?)\) (finished|failed) in ([\d.]+) (s|ms)"

# Every line that one of these two patterns matches holds one of these words.
SCHEDULER_WORDS = ["Job ", "Stage "]

# Kinds of trouble, tried in this order, case-insensitive; the first match wins.
SIGNAL_RULES: list[tuple[str, str]] = [
    ("out_of_memory", r"OutOfMemoryError|OOM|Container killed .* memory"),
    ("disk_spill", r"[Ss]pilling|spill(ed)? .* to disk"),
    ("gc_pressure", r"GC overhead|Full GC|heartbeat(er)? .* timed? ?out"),
    ("lost_executor", r"Lost executor|ExecutorLostFailure|Removing executor"),
    ("task_retry", r"Lost task|Resubmitt(ed|ing)|FetchFailed"),
    ("throttling", r"SlowDown|Throttl|503 Slow Down|Rate exceeded"),
]

# Every line of ASCII characters that one of the rules above matches holds one of these, in any case.
SIGNAL_WORDS = [
    "outofmemoryerror", "oom", "container killed", "spill", "gc overhead", "full gc", "heartbeat", "lost executor",
    "executorlostfailure", "removing executor", "lost task", "resubmitt", "fetchfailed", "slowdown", "slow down",
    "throttl", "rate exceeded",
]

SIGNATURE_CHARS = 300
EXAMPLE_CHARS = 500
ACTION_CHARS = 120


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode included (``trim`` only removes spaces)."""
    return F.regexp_replace(c, UNICODE + r"^\s+|\s+$", "")


def clean_dbt_msg(c: Column) -> Column:
    """dbt message text: null as '', colour codes removed, surrounding white space stripped."""
    return strip_space(F.regexp_replace(F.coalesce(c, F.lit("")), ANSI_COLOUR, ""))


def clean_log_message(c: Column) -> Column:
    """Driver/executor line text: null as '' and trailing newline characters removed."""
    return F.regexp_replace(F.coalesce(c, F.lit("")), r"\n+\z", "")


def log_level(c: Column) -> Column:
    """ERROR, WARN or INFO as the leftmost whole word of the line, else null."""
    return F.nullif(F.regexp_extract(c, LEVEL, 1), F.lit(""))


def may_show_signal(c: Column) -> Column:
    """Whether a line holds a word that some trouble signal needs: true for every line with a signal, and a few others."""
    # other letters may equal ASCII ones when case is ignored, such as the Kelvin sign and k
    other = r"[^\x00-\x7f]"
    # a look at the first letter spares most places in a line the comparison with every word
    first = "".join(sorted({word[0] for word in SIGNAL_WORDS}))
    return c.rlike(f"(?i){other}|(?=[{first}])(?:{'|'.join(SIGNAL_WORDS)})")


def signal_of(c: Column, rules: list[tuple[str, str]] | None = None) -> Column:
    """The first matching trouble kind of a line, else null.

    Most lines show no trouble: one search for words spares them the far slower patterns.  It names the
    line once, because a filter derives ``c`` anew for each mention, such as the cleaning of a message.
    """
    expr = None
    for name, pattern in reversed(rules or SIGNAL_RULES):
        hit = c.rlike("(?i)" + UNICODE + pattern)
        expr = F.when(hit, F.lit(name)) if expr is None else F.when(hit, F.lit(name)).otherwise(expr)
    return expr if rules else F.when(may_show_signal(c), expr)


def error_signature(c: Column) -> Column:
    """The grouping key of a warning or error: digit runs masked, then cut to 300 characters."""
    return F.substring(F.regexp_replace(c, UNICODE + r"\d+", "#"), 1, SIGNATURE_CHARS)


def session_uuid_of_stream(c: Column) -> Column:
    """Session UUID of a driver or executor stream: the name without '-driver' or '-exec-N'."""
    return F.regexp_replace(c, r"-(driver|exec-[0-9]+)$", "")


def seconds_from(number: Column, unit: Column) -> Column:
    """A duration text in seconds or milliseconds as seconds; malformed numbers such as 1.2.3 give null."""
    num = F.when(number.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"), number.cast("double"))
    return F.when(unit == "ms", num / 1000.0).otherwise(num)
