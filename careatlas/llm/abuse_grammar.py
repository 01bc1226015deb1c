"""A weighted grammar of abusive clauses: (insult | threat), composed with target, negation and reported speech.

Each path through the first two transducers selects one cue in a clause. The remaining transducers reweight that cue
by its context, and the clause score is the sum of its path weights. For example, "you are an idiot" scores 3, "what a
stupid bug" 1, "she said you are an idiot" 0.45 and "you are not an idiot" 0.3; "I will kill you" scores 4 and "kill
the process" 0.2.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

from careatlas.llm.abuse_lexicon import Symbol
from careatlas.llm.transducers import Arc, Transducer

_INSULT_WEIGHT, _THREAT_WEIGHT = 3.0, 4.0
# Discount multipliers applied to the base weights.
_UNTARGETED_WEIGHTS = {Symbol.THE_INSULT: 1 / 3, Symbol.THE_THREAT: 0.05}
_WITHOUT_INTENT = 0.1
_NEGATED = 0.1
_REPORTED = 0.15
# Context window sizes: the number of subsequent symbols that a word affects.
_SPEAKER_REACH = 7
_TARGET_REACH = 6
_CUE_REACH = 3
_NEGATION_REACH = 4

_SELECTED_CUE_SYMBOLS = (Symbol.THE_INSULT, Symbol.THE_THREAT)


def build_insult_transducer() -> Transducer:
    """Build a transducer that selects one insult per path."""

    def transition(is_selected: bool, symbol: Symbol) -> Iterator[Arc]:
        yield Arc(symbol, is_selected)
        if symbol is Symbol.INSULT and not is_selected:
            yield Arc(Symbol.THE_INSULT, True, _INSULT_WEIGHT)

    return Transducer.from_rule(Symbol, [False], transition, final=float)


def build_threat_transducer() -> Transducer:
    """Build a transducer that selects one violent verb per path.

    The verb signals intent if it closely follows a first-person pronoun or starts the clause as an imperative.
    """

    def transition(state: tuple[bool, int], symbol: Symbol) -> Iterator[Arc]:
        is_selected, intent_window = state
        yield Arc(
            symbol,
            (
                is_selected,
                (
                    _SPEAKER_REACH
                    if symbol is Symbol.SPEAKER and not is_selected
                    else max(intent_window - 1, 0)
                ),
            ),
        )
        if symbol is Symbol.VIOLENCE and not is_selected:
            yield Arc(
                Symbol.THE_THREAT,
                (True, 0),
                _THREAT_WEIGHT * (1 if intent_window else _WITHOUT_INTENT),
            )

    return Transducer.from_rule(
        Symbol, [(False, 2)], transition, final=lambda state: float(state[0])
    )


def target() -> Transducer:
    """Build a transducer that discounts a cue unless a target closely precedes or follows it."""
    idle_state = (None, 0)

    def transition(state: tuple[Symbol | None, int], symbol: Symbol) -> Iterator[Arc]:
        recent_symbol, window = state
        if symbol in _SELECTED_CUE_SYMBOLS and recent_symbol is Symbol.TARGET:
            yield Arc(symbol, idle_state)
        elif symbol in _SELECTED_CUE_SYMBOLS:
            yield Arc(symbol, (symbol, _CUE_REACH), _UNTARGETED_WEIGHTS[symbol])
        elif symbol is Symbol.TARGET and recent_symbol in _SELECTED_CUE_SYMBOLS:
            yield Arc(symbol, idle_state, 1 / _UNTARGETED_WEIGHTS[recent_symbol])
        elif symbol is Symbol.TARGET:
            yield Arc(symbol, (symbol, _TARGET_REACH))
        else:
            yield Arc(symbol, (recent_symbol, window - 1) if window > 1 else idle_state)

    return Transducer.from_rule(Symbol, [idle_state], transition)


def build_negation_transducer() -> Transducer:
    """Build a transducer that discounts a cue shortly after a negation. A comma or "but" ends the negation scope."""

    def transition(window: int, symbol: Symbol) -> Iterator[Arc]:
        next_window = {Symbol.NEGATION: _NEGATION_REACH, Symbol.PAUSE: 0}.get(
            symbol, max(window - 1, 0)
        )
        yield Arc(
            symbol,
            next_window,
            _NEGATED if window and symbol in _SELECTED_CUE_SYMBOLS else 1.0,
        )

    return Transducer.from_rule(Symbol, [0], transition)


def build_reported_speech_transducer() -> Transducer:
    """Build a transducer that discounts a cue after "she said", or in a quotation followed by "she said".

    First-person attributions such as "I said" do not count as reported speech.
    """
    transition_table = {
        ("own", Symbol.SPEAKER): "speaker",
        ("own", Symbol.REPORTING): "reported",
        ("cue", Symbol.QUOTE): "quoted cue",
        ("quoted cue", Symbol.SPEAKER): "done",
        ("quoted cue", Symbol.REPORTING): "done",
        **{
            (state, cue): "cue"
            for state in ("own", "speaker")
            for cue in _SELECTED_CUE_SYMBOLS
        },
        **{("reported", cue): "done" for cue in _SELECTED_CUE_SYMBOLS},
    }
    discounted_transitions = {
        ("quoted cue", Symbol.REPORTING),
        *(("reported", cue) for cue in _SELECTED_CUE_SYMBOLS),
    }

    def transition(state: str, symbol: Symbol) -> Iterator[Arc]:
        next_state = transition_table.get(
            (state, symbol), "own" if state == "speaker" else state
        )
        yield Arc(
            symbol,
            next_state,
            _REPORTED if (state, symbol) in discounted_transitions else 1.0,
        )

    return Transducer.from_rule(Symbol, ["own"], transition)


@cache
def abuse_grammar() -> Transducer:
    return (
        build_insult_transducer()
        .union(build_threat_transducer())
        .compose(target())
        .compose(build_negation_transducer())
        .compose(build_reported_speech_transducer())
    )
