"""Quality rules judged by host.

Simple counts say which documents break a rule. Two rules are beyond doubt; the others
misfire on tables, code or poems, so the host decides what a broken one means. Failures are
added up by host, and each rate is shrunk towards the rate of all hosts with a beta prior
that is fitted to the hosts themselves: a small host is judged by the others until it has
enough documents of its own. Where a host breaks a rule more often than hosts do on average,
its documents that break it are rejected; elsewhere they are forgiven. A host that breaks a
rule in most of its documents loses all of them. Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackpulse.llm.corpus import let, words_of

#: Words of the window that counts as a repeat when a text has it twice.
WINDOW = 5
#: The rules by name: true where a document breaks one. Limits are percentages of its words or lines.
RULES = {
    "short": "n_words < 10",
    "repeats": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 30 * n_words",
    "lines": "100 * n_dup_lines > 50 * n_lines",
}
#: Rules that reject a document wherever it comes from. For the others the host decides.
BASE_RULES = ("short", "repeats")
HOST_RULES = tuple(rule for rule in RULES if rule not in BASE_RULES)


def repeated_words(words: str, window: int = WINDOW) -> str:
    """SQL for the number of words that stand in a window of ``window`` words found twice
    or more in the array ``words``."""
    hashed = f"xxhash64({', '.join(f'{words}[i + {k}]' for k in range(window))})"
    starts = f"sequence(0, size({words}) - {window})"
    hashes = f"if(size({words}) > {window}, transform({starts}, i -> {hashed}), cast(array() as array<bigint>))"
    # Sort (hash, place), keep hashes with an equal neighbour, and add up their stretches.
    again = let(
        "sorted",
        "sort_array(transform(hashes, (x, i) -> struct(x, i)))",
        "filter(sorted, (e, i) -> e.x <=> get(sorted, i - 1).x or e.x <=> get(sorted, i + 1).x)",
    )
    lengths = let(
        "places",
        f"sort_array(transform({again}, e -> e.i))",
        f"transform(places, (at, i) -> least({window}, coalesce(get(places, i + 1) - at, {window})))",
    )
    covered = f"aggregate({lengths}, 0L, (total, n) -> total + n)"
    # Most texts repeat no window, and a distinct count shows that without sorting.
    return let("hashes", hashes, f"if(size(array_distinct(hashes)) = size(hashes), 0L, {covered})")


def text_counts(text: str = "text") -> Column:
    """Counts of the column ``text`` as a struct; a null text counts as empty."""
    text = f"coalesce({text}, '')"
    lines = f"filter(split({text}, '\\n', -1), line -> line rlike r'[^\\x20\\x09-\\x0D]')"
    counts = f"""struct(
        cast(size(words) as bigint) as n_words,
        cast(char_length(array_join(words, '')) as bigint) as word_chars,
        cast(regexp_count({text}, '[#*$%&|<>]') as bigint) as n_symbols,
        cast(size(lines) - size(array_distinct(lines)) as bigint) as n_dup_lines,
        {repeated_words("words")} as n_repeat_words,
        cast(size(lines) as bigint) as n_lines)"""
    return F.expr(let("words", words_of(text), let("lines", lines, counts)))


def host_rates(failures: DataFrame, rules: list[str]) -> DataFrame:
    """Shrunk failure rate of every host and rule, and what hosts have on average.

    ``failures`` has ``host`` and a boolean column per rule. The beta prior of a rule has
    the mean of all documents and the spread between hosts that their sizes don't explain
    (method of moments); hosts that differ no more than by chance all get the mean.
    Returns ``host, n_docs`` and, for each rule, ``<rule>_rate`` and ``<rule>_mean``, one row
    per host.
    """
    hosts = failures.groupBy("host").agg(F.expr("count(*) as n_docs"), *[F.expr(f"count_if({r}) as {r}") for r in rules])
    sums = ", ".join(f"sum({r}) / sum(n_docs) as {r}_mean" for r in rules)
    means = hosts.selectExpr("count(*) as hosts", "sum(n_docs) as total", "sum(power(n_docs, 2)) as squares", *sums.split(", "))
    spread = [f"sum(n_docs * power({r} / n_docs - {r}_mean, 2)) as {r}_spread" for r in rules]
    hosts = hosts.crossJoin(F.broadcast(means))  # one row of totals
    spreads = hosts.selectExpr(*spread)
    columns = []
    for r in rules:
        # Variance between hosts: what binomial noise leaves of the weighted spread. A beta
        # prior of weight k has the variance mean * (1 - mean) / (k + 1).
        binomial = f"{r}_mean * (1 - {r}_mean)"
        between = f"({r}_spread - (hosts - 1) * {binomial}) / nullif(total - squares / total, 0)"
        weight = f"greatest({binomial} / if({between} > 0, {between}, null) - 1, 0)"
        columns.append(f"coalesce(({r} + {weight} * {r}_mean) / (n_docs + {weight}), {r}_mean) as {r}_rate")
        columns.append(f"{r}_mean")
    return hosts.crossJoin(F.broadcast(spreads)).selectExpr("host", "n_docs", *columns)


def judge(docs: DataFrame, host: str = "source", most_failures: float = 0.5) -> DataFrame:
    """Counts and verdicts for every document.

    Returns one row per row of ``docs``: ``doc_id``, the counts of `text_counts`,
    ``base_failed`` (too short or too repetitive), ``kept``, ``host_failed`` (the host's
    shrunk failure rate of some rule is above ``most_failures``), ``host`` and
    ``strict_rules`` (those that the host breaks more often than hosts do on average). A
    document is kept unless it failed a base rule, its host failed, or it breaks a rule that
    is strict on its host. Null texts count as empty and are thus too short; rows without a
    host form a host of their own.
    """
    own_id, own_host = F.col("doc_id").cast("long").alias("doc_id"), F.col(host).cast("string").alias("host")
    rows = docs.select(own_id, own_host, text_counts().alias("counts")).select("doc_id", "host", "counts.*").checkpoint()
    rows = rows.selectExpr("*", *[f"{broken} as {rule}" for rule, broken in RULES.items()])
    worst = f"greatest(0, {', '.join(f'{rule}_rate' for rule in RULES)})"
    strict = ", ".join(f"if({rule}_rate > {rule}_mean, '{rule}', null)" for rule in HOST_RULES)
    hosts = host_rates(rows, list(RULES)).selectExpr(
        "host as judged", f"{worst} > {most_failures} as host_failed", f"array_compact(array({strict})) as strict_rules"
    )
    broken = ", ".join(f"if({rule}, '{rule}', null)" for rule in HOST_RULES)
    return rows.join(hosts, F.expr("host <=> judged")).selectExpr(
        *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        f"{' or '.join(BASE_RULES)} as base_failed",
        f"not (host_failed or {' or '.join(BASE_RULES)} or arrays_overlap(strict_rules, array_compact(array({broken})))) as kept",
        *("host_failed", "host", "strict_rules"),
    )
