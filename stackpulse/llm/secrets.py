"""Find and mask secrets in texts with a trigram index.

Each rule is a regular expression. `trigrams.query` derives which trigrams a text must hold
to match it. The index lists, for every trigram that some rule asks for, the texts that
hold it (in lower case). Intersecting these lists gives each rule's candidates, and only
those are scanned with the expression itself. A rule without mandatory trigrams scans
every text. Everything runs on built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackpulse.llm.corpus import id_and_text, let, text_key
from stackpulse.llm.trigrams import query

SPANS = "array<struct<start:int,place:int,end:int,kind:string>>"
#: Characters of the blocks that a text is cut into for masking.
BLOCK = 1024


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` (leftmost, non-overlapping) whose group
    ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGN = Rule(
    "assign",
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2,
    least=6,
)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", least=20)
HEX = Rule("hex", r"[0-9a-f]{24,}")
BASE_RULES = (ASSIGN, ACCESS, HEX)
#: Further well-known credential formats.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", least=40),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


def postings(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The index: one row ``trigram, doc_id, text_key`` for every text that holds a
    trigram of some rule. ``texts`` has ``doc_id, text_key, text``."""
    asked = sorted({t for rule in rules for needed in query(rule.pattern) for t in needed})
    vocabulary = f"array({', '.join(map(_literal, asked))})"
    held = let("low", "lower(text)", f"filter({vocabulary}, t -> contains(low, t))")
    return texts.selectExpr("doc_id", "text_key", f"explode({held}) as trigram")


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def candidates(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``doc_id, text_key, kinds``: the rules with mandatory trigrams that a text may match."""
    asking: dict[str, list[str]] = {}
    for rule in rules:
        for number, needed in enumerate(query(rule.pattern)):
            for trigram in needed:
                asking.setdefault(trigram, []).append(f"struct('{rule.kind}' as kind, {number} as number, {len(needed)} as size)")
    if not asking:
        return texts.selectExpr("doc_id", "text_key", "cast(array() as array<string>) as kinds").where("false")
    clauses = ", ".join(f"{_literal(t)}, array({', '.join(found)})" for t, found in sorted(asking.items()))
    return (
        postings(texts, rules)
        .selectExpr("doc_id", "text_key", "trigram", f"inline(map({clauses})[trigram])")
        .groupBy("doc_id", "text_key", "kind", "number", "size")
        .agg(F.count_distinct("trigram").alias("held"))
        .where("held = size")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _running(values: str, join: str) -> str:
    """SQL for the running total of an array, where ``join`` makes one of ``a`` and ``b``.
    Each pass joins every total with the one as far before it as it reaches, so the time
    hardly grows faster than the array."""
    joined = f"transform(done, (b, i) -> if(i < shiftleft(1, pass), b, {let('a', 'done[i - shiftleft(1, pass)]', join)}))"
    return f"aggregate(sequence(0, char_length(bin(size({values}))) - 1), {values}, (done, pass) -> {joined})"


def _matches(text: str, rule: Rule, place: int) -> str:
    """SQL for the spans of one rule: an array of ``start, place, end, kind`` in code points."""
    pattern = 'r"' + rule.pattern.replace('"', r"\x22") + '"'
    sizes = f"transform(regexp_extract_all({text}, {pattern}, 0), m -> char_length(m))"
    checked = f"transform(regexp_extract_all({text}, {pattern}, {rule.group}), m -> char_length(m))" if rule.group else "sizes"
    gaps = f"transform(split({text}, {pattern}, -1), gap -> char_length(gap))"
    # A match ends after all gaps and matches up to it.
    steps = f"zip_with(sizes, slice({gaps}, 1, size(sizes)), (size, gap) -> size + gap)"
    span = f"struct(ends[i] - sizes[i] as start, {place} as place, ends[i] as end, '{rule.kind}' as kind)"
    long_enough = let("checked", checked, f"filter(sequence(0, size(sizes) - 1), i -> checked[i] >= {rule.least})")
    spans = let("steps", steps, let("ends", _running("steps", "a + b"), f"transform({long_enough}, i -> {span})"))
    return let("sizes", sizes, f"if(size(sizes) = 0, cast(array() as {SPANS}), {spans})")


def _scanned(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``row`` (a document's own columns), ``text_key`` and ``spans``."""
    texts = id_and_text(docs).select("doc_id", text_key("text").alias("text_key"), "text")
    found = candidates(texts, rules).select("doc_id", F.col("text_key").alias("k"), "kinds")
    text = "coalesce(row.text, '')"
    rows = docs.select(F.struct("*").alias("row")).withColumn("text_key", text_key(F.expr(text)))
    own_id = F.col("row.doc_id").cast("long")
    rows = rows.join(found, own_id.eqNullSafe(F.col("doc_id")) & (F.col("text_key") == F.col("k")), "left")
    parts = []
    for place, rule in enumerate(rules):
        matches = _matches(text, rule, place)
        if frozenset() not in query(rule.pattern):
            matches = f"if(array_contains(kinds, '{rule.kind}'), {matches}, cast(array() as {SPANS}))"
        parts.append(matches)
    return rows.selectExpr("row", "text_key", f"sort_array(concat({', '.join(parts)})) as spans")


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Spans of all secrets in every text.

    Returns one row per row of ``docs``: ``doc_id``, ``text_key`` and ``spans``, an array of
    ``start, place, end, kind`` sorted by start, then by the order of the rules
    (``place``). Positions count code points; the end is exclusive. A null text counts as
    empty and has no spans.
    """
    return _scanned(docs, rules).select(F.col("row.doc_id").cast("long").alias("doc_id"), "text_key", "spans")


def of_kinds(kinds: Sequence[str]) -> str:
    """SQL for the spans that are of one of ``kinds``."""
    return f"filter(spans, span -> span.kind in ({', '.join(map(_literal, kinds))}))"


def span_list(spans: str) -> str:
    """SQL for spans as text: ``kind:start:end``, comma-joined."""
    return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"


def _between(start: str, end: str) -> str:
    """SQL for the characters from ``start`` to ``end`` of a text cut into ``blocks``, which
    saves counting from the start of the text."""
    cut = f"slice(blocks, start div {BLOCK} + 1, end div {BLOCK} - start div {BLOCK} + 1)"
    return let("start", f"cast({start} as int)", let("end", end, f"substring(array_join({cut}, ''), start % {BLOCK} + 1, end - start)"))


def mask_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + MORE_RULES, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping spans share one.

    Other columns stay as they are, but ``n_chars``, if there is one, follows the text.
    """
    # A span that starts before the end of an earlier one shares its mask.
    apart = "filter(sequence(0, size(spans) - 1), i -> i = 0 or spans[i].start >= ends[i - 1])"
    before = _between("if(i = 0, 0, ends[i - 1])", "spans[i].start")
    parts = f"array_join(transform({apart}, i -> concat({before}, {_literal(mask)})), '')"
    rest = _between("element_at(ends, -1)", "char_length(row.text)")
    ends = let("own", "transform(spans, span -> span.end)", _running("own", "greatest(a, b)"))
    blocks = f"regexp_extract_all(row.text, r'(?s).{{1,{BLOCK}}}', 0)"
    masked = f"if(size(spans) > 0, {let('ends', ends, let('blocks', blocks, f'concat({parts}, {rest})'))}, null)"
    rows = _scanned(docs, rules).selectExpr("row", f"{masked} as masked")
    changed = {"text": F.expr("coalesce(masked, row.text)")}
    if "n_chars" in docs.columns:
        size = F.char_length("masked").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.coalesce(size, "row.n_chars")
    return rows.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
