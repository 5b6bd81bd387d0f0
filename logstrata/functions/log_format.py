"""The access-log line format, and expressions that parse a line with a single regex match."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The combined log format accepted by the raw layer, and the names of its capture groups.
LINE_PATTERN = (
    r'(.+?) - - \[(.+?)\] "(.+?) (.+?) (.+?/.+?)" (.+?) (.+?) "(.+?)" "(.+?)"'
)
LINE_GROUPS = (
    "client_ip",
    "datetime",
    "method",
    "request",
    "protocol",
    "status_code",
    "size",
    "referer",
    "user_agent",
)


def _possessive_until(first_char: str, rest: str = "") -> str:
    """Build a non-backtracking version of ``.+?`` up to the delimiter ``first_char + rest``."""
    segment = rf"[^{first_char}\n]*+"
    return (
        rf".{segment}(?:{first_char}(?!{rest}){segment})*+" if rest else f".{segment}"
    )


# Linear-time equivalent of LINE_PATTERN, whose lazy groups backtrack catastrophically on lines that
# don't match: one long crafted URL can take hours. If the rest of a line matches after a later
# delimiter it also matches after the first, so committing to the first captures the same groups.
_LINEAR_LINE_PATTERN = (
    r'({}) - - \[({})\] "({}) ({}) ({}/{})" ({}) ({}) "({})" "({})"'.format(
        _possessive_until(" ", r"- - \["),
        _possessive_until(r"\]", ' "'),
        _possessive_until(" "),
        _possessive_until(" "),
        _possessive_until("/"),
        _possessive_until('"', " "),
        _possessive_until(" "),
        _possessive_until(" ", '"'),
        _possessive_until('"', ' "'),
        _possessive_until('"'),
    )
)

_TOKEN = r"([^ \n]++)"
_QUOTED = r'"([^"\\\n]*+(?:\\.[^"\\\n]*+)*+)"'
_FULL_PATTERN = (
    rf" *+{_TOKEN} {_TOKEN} {_TOKEN} \[([^\]\n]*+)\] {_QUOTED} {_TOKEN} {_TOKEN}"
    rf" {_QUOTED} {_QUOTED}(?: {_QUOTED})?"
)
FULL_GROUPS = (
    "client_ip",
    "identity",
    "user_name",
    "datetime",
    "request_line",
    "status_code",
    "size_bytes",
    "referer",
    "user_agent",
    "forwarded_for",
)


def extract_leading_groups(line: Column, pattern: str, groups: Sequence[int]) -> Column:
    """Extract numbered capture groups from the start of a line; all are empty without a match.

    ``regexp_extract`` would run the regex once per group. Instead, a single match replaces the line
    with its groups delimited by newlines, which no group can contain.
    """
    replacement = "\n".join(f"${group}" for group in groups)
    return F.split(
        F.regexp_replace(line, f"(?d)^(?:{pattern})?(?s:.*)", replacement), "\n"
    )


def line_fields(line: Column, names: Sequence[str]) -> Column:
    """Extract the named :data:`LINE_GROUPS` of a line as an array."""
    groups = [LINE_GROUPS.index(name) + 1 for name in names]
    return extract_leading_groups(line, _LINEAR_LINE_PATTERN, groups)


def extract_full_line_fields(line: Column) -> Column:
    """Extract the :data:`FULL_GROUPS` of a line as an array, without unescaping quoted fields."""
    return extract_leading_groups(line, _FULL_PATTERN, range(1, len(FULL_GROUPS) + 1))


def first_token(line: Column) -> Column:
    """Return the first space-delimited token of a line, ignoring leading spaces."""
    return F.substring_index(F.ltrim(line), " ", 1)
