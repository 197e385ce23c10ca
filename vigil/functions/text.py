"""Column expressions over log text: cleaning, keyword scores, pattern flags,
severity classes, token masks and extractors.

All expressions are built-in Spark functions so they run inside whole-stage
code generation. Java regexes are given flags that bring them close to
Python's ``re`` on ``str``: ``(?U)`` makes ``\\d``, ``\\w``, ``\\b`` and case
folding Unicode-aware and ``(?d)`` lets ``.`` stop only at ``\\n``.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a line: every character for which
# Python's str.isspace() holds (Unicode white space plus the four ASCII
# information separators).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Keywords of the basic report's level score, matched as lower-case substrings.
BASIC_KEYWORDS = ["error", "fail", "critical", "panic", "exception", "traceback", "fatal", "warning"]

# The fifteen line pattern flags, in report order, each a case-insensitive search.
PATTERN_FLAGS = {
    "is_exception": r"exception|traceback",
    "is_error": r"\berror\b",
    "is_critical": r"critical|fatal|panic",
    "is_warning": r"\bwarn(ing)?\b",
    "is_connection_fail": r"(connection|connect).{0,30}(failed|refused|timeout|timed out|no route)",
    "is_no_route": r"no route to host|network is unreachable",
    "is_timeout": r"timeout|timed out|deadline exceeded",
    "is_oom": r"out of memory|oomkilled|memoryerror|cannot allocate",
    "is_segfault": r"segmentation fault|segfault|signal 11",
    "is_permission": r"permission denied|access denied|eacces",
    "is_disk": r"no space left|disk full|i/o error|input/output error",
    "is_http_error": r"http [45]\d{2}|status.?code.?[45]\d{2}",
    "is_restart": r"restarting|container.*restart|restart.*container",
    "is_stacktrace": r"file \".*\.py\", line \d+",
    "is_tcp_error": r"\[tcp @|tcp://.*(failed|error|refused)",
}
FLAG_NAMES = list(PATTERN_FLAGS)

# Texts of which every match of a pattern contains at least one, so that a line with none of them needs no search. The
# patterns that are missing here are plain alternatives, which such a test answers alone.
PATTERN_ANCHORS = {
    "is_error": ["error"],
    "is_warning": ["warn"],
    "is_connection_fail": ["connect"],
    "is_http_error": ["http ", "status"],
    "is_restart": ["restart"],
    "is_stacktrace": ["file \""],
    "is_tcp_error": ["[tcp @", "tcp://"],
}

# The characters that equal an ASCII letter when case is ignored, and those letters.
_ANY_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ\u0130\u0131\u212a\u017f"
_ONE_CASE = "abcdefghijklmnopqrstuvwxyziiks"

# Severity classes of a log line with their scores and the flags that raise
# them; the first class whose flags hold wins, INFO otherwise.
SEVERITY_RULES = [
    ("CRITICAL", 5, ["is_critical"]),
    ("EXCEPTION", 4, ["is_exception", "is_oom", "is_segfault"]),
    ("ERROR", 3, ["is_error", "is_connection_fail", "is_no_route"]),
    ("WARNING", 2, ["is_timeout", "is_http_error", "is_stacktrace", "is_tcp_error", "is_warning"]),
]
SEVERITY_LEVELS = ["CRITICAL", "EXCEPTION", "ERROR", "WARNING", "INFO"]
ERROR_LEVELS = ["ERROR", "EXCEPTION", "CRITICAL"]

# Masks applied in order before tokenising a line for template mining.
TOKEN_MASKS = [
    (r"\d{1,3}(?:\.\d{1,3}){3}(:\d+)?", "<IP>"),
    (r"0x[0-9a-fA-F]+", "<HEX>"),
    (r"\b\d+\b", "<NUM>"),
    (r"[\"'`].*?[\"'`]", "<STR>"),
]

# Extractors: an ip:port endpoint, and a named error or exception type.
ENDPOINT_PATTERN = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}:\d+"
EXCEPTION_NAME_PATTERN = r"[A-Z][a-zA-Z]+Error|[A-Z][a-zA-Z]+Exception"

# Java flags: Unicode classes and case folding, and '.' stops only at '\n'.
_UNI = "(?Ud)"
_UNI_CI = "(?iUd)"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (Python ``str.strip`` semantics)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def level_score(msg: Column) -> Column:
    """1 when the lower-cased line contains any basic keyword, else 0."""
    low = F.lower(msg)
    hit = F.lit(False)
    for kw in BASIC_KEYWORDS:
        hit = hit | low.contains(kw)
    return hit.cast("int")


def flag(msg: Column, pattern: str) -> Column:
    """1 when the case-insensitive pattern is found anywhere in the line."""
    return msg.rlike(_UNI_CI + pattern).cast("int")


def fold_case(msg: Column) -> Column:
    """The line with every character that equals an ASCII letter when case is ignored replaced by the lower-case letter.

    Lower-case patterns find the same in it as a case-insensitive search finds in the line, in a fraction of the time.
    """
    return F.when(F.octet_length(msg) == F.length(msg), F.lower(msg)).otherwise(F.translate(msg, _ANY_CASE, _ONE_CASE))


def folded_flag(folded: Column, name: str) -> Column:
    """The named pattern flag of a line that :func:`fold_case` gave."""
    pattern = PATTERN_FLAGS[name]
    found = reduce(or_, [folded.contains(text) for text in PATTERN_ANCHORS.get(name) or pattern.split("|")])
    return (found & folded.rlike(_UNI + pattern) if name in PATTERN_ANCHORS else found).cast("int")


def flag_columns(msg: Column, patterns: dict[str, str] | None = None) -> list[Column]:
    """All pattern flags as named 0/1 columns."""
    patterns = PATTERN_FLAGS if patterns is None else patterns
    return [flag(msg, p).alias(name) for name, p in patterns.items()]


def folded_flag_columns(folded: Column) -> list[Column]:
    """The fifteen pattern flags, from a line that :func:`fold_case` gave."""
    return [folded_flag(folded, name).alias(name) for name in FLAG_NAMES]


def severity_expr(flags: dict[str, Column] | None = None) -> tuple[Column, Column]:
    """(severity, severity_score) from flag columns; first matching rule wins."""
    get = (lambda n: F.col(n)) if flags is None else (lambda n: flags[n])
    sev = F.lit("INFO")
    score = F.lit(1)
    for name, s, names in reversed(SEVERITY_RULES):
        cond = F.lit(False)
        for n in names:
            cond = cond | (get(n) == 1)
        sev = F.when(cond, F.lit(name)).otherwise(sev)
        score = F.when(cond, F.lit(s)).otherwise(score)
    return sev, score


def error_level(flags: dict[str, Column] | None = None) -> Column:
    """True when the severity is ERROR, EXCEPTION or CRITICAL.

    Equivalent to testing the derived severity, but stated on the flags of
    the first three rules so a filter evaluates each pattern at most once.
    """
    get = (lambda n: F.col(n)) if flags is None else (lambda n: flags[n])
    cond = F.lit(False)
    for _, _, names in SEVERITY_RULES[:3]:
        for n in names:
            cond = cond | (get(n) == 1)
    return cond


def mask_text(msg: Column) -> Column:
    """Apply the token masks in order (case-sensitive, Unicode digits)."""
    out = msg
    for pattern, repl in TOKEN_MASKS:
        out = F.regexp_replace(out, _UNI + pattern, repl)
    return out


def tokens(text: Column) -> Column:
    """Maximal runs of non-white-space characters, in order."""
    return F.regexp_extract_all(text, F.lit(r"(?U)[^\s\x1c-\x1f]+"), 0)


def has_token(msg: Column) -> Column:
    """Whether a line has any token: masks never remove text, so one character that is no white space is enough."""
    return msg.rlike(r"(?U)[^\s\x1c-\x1f]")


def mask_tokens(msg: Column) -> Column:
    """Masked tokens of an already stripped line."""
    return tokens(mask_text(msg))


def extract_all(msg: Column, pattern: str, case_insensitive: bool = False) -> Column:
    """Every non-overlapping match of a pattern, left to right."""
    prefix = _UNI_CI if case_insensitive else _UNI
    return F.regexp_extract_all(msg, F.lit(prefix + pattern), 0)
