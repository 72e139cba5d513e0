"""Text handling for probe output: names, lines, banners, process lines, versions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, for trimming names (Java regex, \z = end of input).
_EDGE_SPACE = r"^\s+|\s+\z"


def strip_space(c: Column) -> Column:
    """Trim white space (spaces, tabs, line breaks) from both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_probe(c: Column) -> Column:
    """Probe name as the check knows it: trimmed and lower-cased."""
    return F.lower(strip_space(c))


def normalize_hostname(c: Column) -> Column:
    """Hostname for matching: trimmed, lower-cased, one trailing dot removed."""
    h = F.lower(strip_space(c))
    return F.when(h.endswith("."), h.substr(F.lit(1), F.length(h) - 1)).otherwise(h)


def output_lines(output: Column) -> Column:
    """Probe output as an array of lines: split at '\\n', one trailing '\\r' removed.

    Null output reads as empty text, i.e. a single empty line.
    """
    raw = F.split(F.coalesce(output, F.lit("")), "\n")
    return F.transform(
        raw,
        lambda line: F.when(
            line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)
        ).otherwise(line),
    )


def first_line(output: Column) -> Column:
    """First line of the output (empty string for empty or null output)."""
    return F.get(output_lines(output), 0)


def first_line_containing(output: Column, needle: str) -> Column:
    """First line containing ``needle`` (case-sensitive), null when none does."""
    return F.get(F.filter(output_lines(output), lambda line: line.contains(needle)), 0)


def blank_to_null(c: Column) -> Column:
    """Null for a missing or empty line, the line itself otherwise."""
    return F.when(c != "", c)


# A process line: decimal pid, one or more spaces, then one name without spaces.
PROCESS_LINE = r"^([0-9]+) +([^ ]+)\z"


def process_pid(trimmed: Column) -> Column:
    """Pid of a trimmed process line, null if the line is not '<pid> <name>'."""
    return F.when(
        trimmed.rlike(PROCESS_LINE),
        F.regexp_extract(trimmed, PROCESS_LINE, 1).try_cast("bigint"),
    )


def process_name(trimmed: Column) -> Column:
    """Main class of a trimmed process line, null if the line is not '<pid> <name>'."""
    return F.when(trimmed.rlike(PROCESS_LINE), F.regexp_extract(trimmed, PROCESS_LINE, 2))


# A version token: digits, dots and underscores only, with at least one dot.
VERSION_TOKEN = r"^[0-9._]*\.[0-9._]*\z"


def version_of(line: Column) -> Column:
    """Version in a banner line: its first space-separated token that, with double
    quotes removed, is made of digits, dots and underscores and contains a dot."""
    tokens = F.transform(F.split(F.coalesce(line, F.lit("")), " "), lambda t: F.replace(t, F.lit('"'), F.lit("")))
    return F.get(F.filter(tokens, lambda t: t.rlike(VERSION_TOKEN)), 0)


def java_major(version: Column) -> Column:
    """Java major version: the number after '1.' for old-style versions ('1.8.0_392'
    gives 8), else the number before the first dot ('17.0.9' gives 17)."""
    parts = F.split(version, r"\.")
    return (
        F.when(version.startswith("1."), F.get(parts, 1))
        .otherwise(F.get(parts, 0))
        .try_cast("int")
    )


def error_template(text: Column) -> Column:
    """Mask an error message into a template.

    White space runs collapse to one space and the text is trimmed; every
    space-separated token containing '.' becomes '<name>'; every run of ASCII digits
    becomes '#'.
    """
    collapsed = F.regexp_replace(F.regexp_replace(text, r"\s+", " "), r"^ +| +\z", "")
    tokens = F.transform(
        F.split(collapsed, " "),
        lambda t: F.when(t.contains("."), F.lit("<name>")).otherwise(t),
    )
    return F.regexp_replace(F.array_join(tokens, " "), "[0-9]+", "#")
