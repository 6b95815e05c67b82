"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers process a text as a sequence of token classes. The first two relabel insults and threats that
are negated or in reported speech, the next two score and label each clause, and the last adds weight if the offence
has a target. They are composed into one deterministic transducer, and a clause's score is the sum of the arc weights
along its path.
"""

from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass
from functools import reduce

WORD = "word"
INSULT = "insult"
THREAT = "threat"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
QUOTE, PAUSE, LINE = "quote", "pause", "line"

# The end-of-clause symbol is a tuple, to which transducers append the clause's labels.
END = ()
ALPHABET = (WORD, INSULT, THREAT, TARGET, NEGATION, REPORT, QUOTE, PAUSE, LINE, END)

Symbol = str | tuple[str, ...]
Arc = tuple[Hashable, Symbol, float]


@dataclass(frozen=True)
class GrammarWeights:
    """Each pattern's contribution to the clause score, and the negation scope in words."""

    insult: float = 1.0
    threat: float = 0.1
    aimed_insult: float = 1.0
    aimed_threat: float = 2.9
    negated: float = 0.05
    reported: float = 0.15
    negation_scope: int = 3


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer: `arc(state, symbol)` returns the next state, the output and the weight."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], Arc]

    def compose(self, second: "Transducer") -> "Transducer":
        """Return the transducer that feeds this one's output to `second`, adding their weights."""

        def transition(state: tuple, symbol: Symbol) -> Arc:
            first_state, intermediate, first_weight = self.arc(state[0], symbol)
            second_state, output, second_weight = second.arc(state[1], intermediate)
            return (first_state, second_state), output, first_weight + second_weight

        return Transducer((self.start, second.start), transition)

    def table(self) -> list[list[Arc]]:
        """Return the transition table, indexed by reachable state (numbered from 0) and then by `ALPHABET` index."""
        states, rows = [self.start], []
        while len(rows) < len(states):
            arcs = [self.arc(states[len(rows)], symbol) for symbol in ALPHABET]
            states += [
                state
                for state in dict.fromkeys(arc[0] for arc in arcs)
                if state not in states
            ]
            rows.append(
                [
                    (states.index(state), output, weight)
                    for state, output, weight in arcs
                ]
            )
        return rows


def negation(scope: int) -> Transducer:
    """Mark an offence within `scope` words after a negation, as in "you are not an idiot". A pause ends the scope."""

    def transition(words_left: int, symbol: Symbol) -> Arc:
        if symbol == NEGATION:
            return scope, symbol, 0.0
        if symbol in (INSULT, THREAT) and words_left:
            return words_left, f"negated {symbol}", 0.0
        return (0 if symbol in (PAUSE, END) else max(words_left - 1, 0)), symbol, 0.0

    return Transducer(0, transition)


def build_reported_speech_transducer() -> Transducer:
    """Mark an offence that follows a reporting verb in the same clause, or is inside quotation marks on its line."""

    def transition(state: tuple[bool, bool], symbol: Symbol) -> Arc:
        in_reported_speech, in_quotes = state
        if symbol in (INSULT, THREAT) and (in_reported_speech or in_quotes):
            return state, f"reported {symbol}", 0.0
        in_reported_speech = symbol == REPORT or (in_reported_speech and symbol != END)
        in_quotes = symbol != LINE and in_quotes != (symbol == QUOTE)
        return (in_reported_speech, in_quotes), symbol, 0.0

    return Transducer((False, False), transition)


def build_offence_transducer(
    offence_type: str, base_weight: float, weights: GrammarWeights
) -> Transducer:
    """Label and score a clause by the most severe form of `offence_type` that it contains."""
    labels = (
        None,
        f"negated {offence_type}",
        f"reported {offence_type}",
        offence_type,
        f"repeated {offence_type}",
    )
    multipliers = (0.0, weights.negated, weights.reported, 1.0, 1.5)

    def transition(max_severity: int, symbol: Symbol) -> Arc:
        if isinstance(symbol, tuple):
            return (
                0,
                (*symbol, labels[max_severity]) if max_severity else symbol,
                base_weight * multipliers[max_severity],
            )
        if symbol == offence_type and max_severity >= labels.index(offence_type):
            return len(labels) - 1, symbol, 0.0
        return (
            max(max_severity, labels.index(symbol) if symbol in labels else 0),
            symbol,
            0.0,
        )

    return Transducer(0, transition)


def target(weights: GrammarWeights) -> Transducer:
    """Add weight to a clause that contains both a target and an offence that is neither negated nor reported."""
    targeted_weights = {INSULT: weights.aimed_insult, THREAT: weights.aimed_threat}

    def transition(has_target: bool, symbol: Symbol) -> Arc:
        if not isinstance(symbol, tuple):
            return has_target or symbol == TARGET, symbol, 0.0
        extra_weight = has_target * sum(
            targeted_weights.get(label.removeprefix("repeated "), 0.0)
            for label in symbol
        )
        return False, (*symbol, TARGET) if extra_weight else symbol, extra_weight

    return Transducer(False, transition)


def compose_grammar(weights: GrammarWeights = GrammarWeights()) -> Transducer:
    """Compose the five transducers into one."""
    cascade = (
        negation(weights.negation_scope),
        build_reported_speech_transducer(),
        build_offence_transducer(INSULT, weights.insult, weights),
        build_offence_transducer(THREAT, weights.threat, weights),
        target(weights),
    )
    return reduce(Transducer.compose, cascade)


def match_clauses(
    transition_table: list[list[Arc]], symbol_ids: bytes
) -> Iterator[tuple[int, str, float]]:
    """Run a transition table over `ALPHABET` indices and yield each matched clause's index, labels and score."""
    state = 0
    score = 0.0
    clause_idx = 0
    end_id = ALPHABET.index(END)
    for symbol_id in symbol_ids + bytes([end_id]):
        state, output, weight = transition_table[state][symbol_id]
        score += weight
        if symbol_id == end_id:
            if output:
                yield clause_idx, " + ".join(output), score
            score, clause_idx = 0.0, clause_idx + 1
