"""Boolean trigram queries from regular expressions.

A text can only match a pattern if it holds the trigrams of the pattern's literal parts.
`query` reads these off the parsed pattern, as alternatives that each need all of a set of
trigrams. Letters are taken in lower case, so the index holds lower-cased text.
"""

from __future__ import annotations

from itertools import product
from re import _constants as op
from re import _parser

#: Literal alternatives followed at once; beyond that a part of the pattern is passed over.
MOST_ALTERNATIVES = 64

Query = frozenset[frozenset[str]]
#: Matches every text.
ANY: Query = frozenset([frozenset()])


def _both(a: Query, b: Query) -> Query:
    joined = {x | y for x in a for y in b}
    return _simplest(joined) if len(joined) <= MOST_ALTERNATIVES else min(a, b, key=len)


def _simplest(alternatives: set[frozenset[str]]) -> Query:
    """Drop alternatives that another one already covers."""
    return frozenset(a for a in alternatives if not any(b < a for b in alternatives))


def _of_strings(strings: set[str]) -> Query:
    return _simplest({frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings})


def _literals(token: tuple) -> set[str] | None:
    """All strings a token can match, if they are few."""
    kind, value = token
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and value[0][0] is not op.NEGATE:
        found: set[str] = set()
        for inner, what in value:
            if inner is op.LITERAL:
                found.add(chr(what).lower())
            elif inner is op.RANGE and what[1] - what[0] < 8:
                found |= {chr(c).lower() for c in range(what[0], what[1] + 1)}
            else:
                return None
        return found
    if kind is op.SUBPATTERN:
        return _sequence_literals(value[-1])
    if kind is op.BRANCH:
        parts = [_sequence_literals(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is op.MAX_REPEAT and value[1] == 1:
        inner = _sequence_literals(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return {""} if kind is op.AT else None


def _sequence_literals(tokens) -> set[str] | None:
    strings = {""}
    for token in tokens:
        part = _literals(token)
        if part is None or len(strings) * len(part) > MOST_ALTERNATIVES:
            return None
        strings = {a + b for a, b in product(strings, part)}
    return strings


def _sequence(tokens) -> Query:
    """Trigrams that any match of a sequence holds."""
    needed, run = ANY, {""}
    for token in tokens:
        part = _literals(token)
        if part is not None and len(part) * len(run) <= MOST_ALTERNATIVES:
            run = {a + b for a, b in product(run, part)}
            continue
        needed, run = _both(needed, _of_strings(run)), {""}
        if part is not None and len(part) <= MOST_ALTERNATIVES:
            run = part
        elif token[0] is op.SUBPATTERN:
            needed = _both(needed, _sequence(token[1][-1]))
        elif token[0] is op.MAX_REPEAT and token[1][0] > 0:
            needed = _both(needed, _sequence(token[1][2]))
        elif token[0] is op.BRANCH:
            either = set().union(*(_sequence(branch) for branch in token[1][1]))
            needed = _both(needed, _simplest(either) if len(either) <= MOST_ALTERNATIVES else ANY)
    return _both(needed, _of_strings(run))


def query(pattern: str) -> Query:
    """What a text must hold to match ``pattern``: all trigrams of at least one member.

    An empty member means that the pattern has no mandatory trigram and every text has
    to be scanned.
    """
    return _sequence(_parser.parse(pattern))
