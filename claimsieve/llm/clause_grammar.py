"""A cascade of five weighted finite-state transducers that recognises abusive clauses.

Each transducer reads and writes one symbol per step. A symbol is a tuple of a word class followed
by the tags added by earlier transducers. The tags on a clause terminator form the clause's
*pattern*, and the product of the arc weights is the probability that such a clause is abusive.
"""

from collections.abc import Callable, Hashable
from functools import partial, reduce
from typing import NamedTuple

# Common English, German, French and Spanish words, plus punctuation, grouped by class.
WORD_CLASSES = {
    "insult": """
        asshole bastard bitch clown clowns cretin disgusting dumb fool fools idiot idiots imbecile
        jerk loser losers moron morons pathetic scum scumbag stupid trash ugly useless vermin
        worthless
        abschaum arschloch dummkopf trottel versager
        abruti connard crétin imbécile ordure salaud
        basura escoria estúpido gilipollas idiota imbécil
    """.split(),
    "threat": """
        behead hurt kill lynch murder shoot stab strangle
        erschießen töte töten umbringen
        égorger frapper tuer
        apuñalar matar matarte
    """.split(),
    "target": """
        he her him she them they you your yourself
        dich dir du euch ihr
        toi tu vous
        eres te tú usted ustedes
    """.split(),
    "negation": """
        ain aren didn doesn don isn never no nobody not wasn weren won wouldn
        kein keine nicht nie
        jamais pas
        jamás nunca
    """.split(),
    "report": """
        alleged called claimed quoted reported said says shouted wrote
        nannte sagte schrieb
        dit écrit traité
        dijo escribió llamó
    """.split(),
    "quote": list('"“”„«»'),
    "pause": list(",:()"),
    "end": [*".!?;", "but", "aber", "mais", "pero"],
    "line": ["\n"],
}
# The word classes, plus a fallback class for all other words.
ALPHABET = (*WORD_CLASSES, "word")
ABUSE_CLASSES = ("insult", "threat")

_CLAUSE_TERMINATORS = ("end", "line")
_NEGATION_WINDOW = 3
_WEIGHTS = {
    "insult": 0.95,
    "threat": 0.9,
    "untargeted": 0.45,
    "negated": 0.15,
    "reported": 0.3,
}

Symbol = tuple[str, ...]


class Arc(NamedTuple):
    state: Hashable
    output: Symbol
    weight: float = 1.0


class Transducer(NamedTuple):
    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` to ``second``, multiplying weights."""

    def step(state: tuple, symbol: Symbol) -> Arc:
        first_arc = first.step(state[0], symbol)
        second_arc = second.step(state[1], first_arc.output)
        return Arc(
            (first_arc.state, second_arc.state),
            second_arc.output,
            first_arc.weight * second_arc.weight,
        )

    return Transducer((first.start, second.start), step)


def build_transition_table() -> list[list[tuple[int, str | None, float]]]:
    """Build a table of (next state, pattern, weight), indexed by state and ``ALPHABET`` position.

    State 0 is the start state. The pattern is None except at the end of an abusive clause.
    """
    cascade = [
        Transducer(False, partial(_step_abuse, "insult")),
        Transducer(False, partial(_step_abuse, "threat")),
        Transducer(False, _step_target),
        Transducer((0, False), _step_negation),
        Transducer((False, False, False), _step_reported_speech),
    ]
    grammar = reduce(compose, cascade)
    states, table = [grammar.start], []
    for state in states:
        arcs = [grammar.step(state, (word_class,)) for word_class in ALPHABET]
        states += dict.fromkeys(arc.state for arc in arcs if arc.state not in states)
        table.append(
            [
                (states.index(dest), " ".join(out[1:]) or None, w)
                for dest, out, w in arcs
            ]
        )
    return table


def _step_abuse(kind: str, seen: bool, symbol: Symbol) -> Arc:
    if symbol[0] not in _CLAUSE_TERMINATORS:
        return Arc(seen or symbol[0] == kind, symbol)
    if not seen:
        return Arc(False, symbol)
    return Arc(False, (*symbol, kind), 1.0 if _is_marked(symbol) else _WEIGHTS[kind])


def _step_target(seen: bool, symbol: Symbol) -> Arc:
    if symbol[0] in _CLAUSE_TERMINATORS:
        return _close_clause(False, symbol, "untargeted", applies=not seen)
    return Arc(seen or symbol[0] == "target", symbol)


def _step_negation(state: tuple[int, bool], symbol: Symbol) -> Arc:
    """Tag a clause as negated if every abusive word is within a negation window.

    A pause closes the window.
    """
    (window_remaining, has_unnegated_abuse), kind = state, symbol[0]
    if kind in _CLAUSE_TERMINATORS:
        return _close_clause(
            (0, False), symbol, "negated", applies=not has_unnegated_abuse
        )
    if kind in ABUSE_CLASSES:
        return Arc(
            (window_remaining, has_unnegated_abuse or window_remaining == 0), symbol
        )
    window_remaining = {"negation": _NEGATION_WINDOW, "pause": 0}.get(
        kind, max(window_remaining - 1, 0)
    )
    return Arc((window_remaining, has_unnegated_abuse), symbol)


def _step_reported_speech(state: tuple[bool, bool, bool], symbol: Symbol) -> Arc:
    """Tag a clause as reported if every abusive word is quoted or follows a reporting verb."""
    (in_quotes, attributed, has_direct_abuse), kind = state, symbol[0]
    if kind in _CLAUSE_TERMINATORS:
        return _close_clause(
            (in_quotes and kind != "line", False, False),
            symbol,
            "reported",
            not has_direct_abuse,
        )
    has_direct_abuse = has_direct_abuse or (
        kind in ABUSE_CLASSES and not in_quotes and not attributed
    )
    return Arc(
        (
            in_quotes != (kind == "quote"),
            attributed or kind == "report",
            has_direct_abuse,
        ),
        symbol,
    )


def _close_clause(state: Hashable, terminator: Symbol, tag: str, applies: bool) -> Arc:
    if applies and _is_marked(terminator):
        return Arc(state, (*terminator, tag), _WEIGHTS[tag])
    return Arc(state, terminator)


def _is_marked(symbol: Symbol) -> bool:
    return len(symbol) > 1
