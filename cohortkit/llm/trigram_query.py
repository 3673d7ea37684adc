"""Trigrams that every match of a regular expression must contain.

The strings that the expression's fixed stretches can stand for are listed; a text
can only match if, for each stretch, it has all trigrams of one of them. Case is ignored.
"""

from __future__ import annotations

from re import _constants as kinds
from re import _parser as syntax

MOST = 64


def _join(left: list[str], right: list[str]) -> list[str] | None:
    both = sorted({a + b for a in left for b in right})
    return both if len(both) <= MOST else None


def _strings(items) -> list[str] | None:
    """All strings the items can match, in lower case, or None if there are too many."""
    out: list[str] | None = [""]
    for kind, value in items:
        own = None
        if kind is kinds.LITERAL:
            own = [chr(value).lower()]
        elif kind is kinds.SUBPATTERN:
            own = _strings(value[-1])
        elif kind is kinds.BRANCH:
            each = [_strings(x) for x in value[1]]
            own = None if None in each else [s for x in each for s in x]
        elif kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
            own = [chr(v).lower() for _, v in value]
        elif kind is kinds.MAX_REPEAT and value[1] == 1:
            own = _strings(value[2])
            own = own and ["", *own] if value[0] == 0 else own
        out = own and _join(out, own)
        if not out:
            return None
    return out


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """Stretches, of which all are needed; each has alternatives, of which one is needed, as lists of trigrams.

    An empty list means that any text may match.
    """
    stretches, run = [], [""]
    for item in [*syntax.parse(pattern), None]:
        own = item and _strings([item])
        longer = own and _join(run, own)
        if longer:
            run = longer
            continue
        if all(len(s) >= 3 for s in run):
            stretches.append([sorted({s[i:i + 3] for i in range(len(s) - 2)}) for s in run])
        run = own or [""]
    return stretches
