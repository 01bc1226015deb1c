"""Lexicon for the abuse grammar, and tokenization of text into clauses of word-class symbols."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import cached_property
from itertools import groupby

import ahocorasick


class Symbol(IntEnum):
    WORD = auto()
    INSULT = auto()
    VIOLENCE = auto()
    TARGET = auto()
    SPEAKER = auto()
    NEGATION = auto()
    REPORTING = auto()
    QUOTE = auto()
    PAUSE = auto()
    # These two are emitted only by the grammar, to mark the insult or threat selected on a path.
    THE_INSULT = auto()
    THE_THREAT = auto()


# Common words of each class in English, French, German and Spanish. Additional insults are learned from labelled data.
_WORDS_BY_CLASS = {
    Symbol.INSULT: """
        asshole assholes bastard bastards bitch clown coward cretin disgusting dumb dumbass fool fools idiot idiotic
        idiots imbecile jerk loser losers moron morons pathetic scum scumbag stupid trash vermin worthless
        abruti abrutie connard connasse crétin débile enfoiré imbécile minable salaud salope
        abschaum arschloch drecksau dummkopf mistkerl schlampe trottel versager vollidiot
        cabrón estúpida estúpido gilipollas idiota imbécil pendejo
    """,
    Symbol.VIOLENCE: """
        beat behead hang hurt kill lynch murder punch rape shoot stab strangle torture
        buter égorger étrangler frapper tabasser tuer
        abstechen erschießen erwürgen töten umbringen verprügeln
        apuñalar estrangular golpear matar mataré
    """,
    Symbol.TARGET: "you yourself yourselves her him them  te toi tu vous  dich dir du euch  eres tú usted vosotros",
    Symbol.SPEAKER: "i we  je nous  ich wir  nosotros vamos voy yo",
    Symbol.NEGATION: """
        ain't aren't can't cannot didn't doesn't don't isn't never no nobody not wasn't weren't won't wouldn't
        jamais pas  kein keine nicht niemals  jamás nunca
    """,
    Symbol.REPORTING: """
        alleged called claimed quoted reported said says shouted told tweeted wrote
        déclaré dit écrit traité  nannte sagt sagte schrieb  dice dijo escribió llamó
    """,
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", : but mais aber sondern pero sino",
}
_WORD_TO_CLASS = {
    word: symbol for symbol, words in _WORDS_BY_CLASS.items() for word in words.split()
}

# Stems are matched as prefixes, so one entry covers a word's inflections and compounds.
STEM_LENGTHS = (4, 5, 6)

WORD = re.compile(r"[^\W\d_]+(?:'t\b)?")
_TOKEN_PATTERN = re.compile(rf'{WORD.pattern}|["“”„«»,:]')
# Split on newlines and sentence-ending punctuation, except before a closing quote, where an attribution may follow.
_CLAUSE_END_PATTERN = re.compile(r'[.!?;…]++(?!["”»])|\n')


def normalize_text(text: str) -> str:
    return text.lower().replace("’", "'")


@dataclass(frozen=True)
class Lexicon:
    """The built-in vocabulary, extended with learned ``insults`` and ``insult_stems``."""

    insults: frozenset[str] = frozenset()
    insult_stems: frozenset[str] = frozenset()

    @cached_property
    def _cues(self) -> ahocorasick.Automaton:
        builtin_cues = (
            word
            for word, symbol in _WORD_TO_CLASS.items()
            if symbol in (Symbol.INSULT, Symbol.VIOLENCE)
        )
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for cue in (*builtin_cues, *self.insults, *self.insult_stems):
            automaton.add_word(cue)
        automaton.make_automaton()
        return automaton

    def _may_have_cue(self, text: str) -> bool:
        return next(self._cues.iter(text), None) is not None

    def symbol(self, token: str) -> Symbol:
        if token in _WORD_TO_CLASS:
            return _WORD_TO_CLASS[token]
        if token in self.insults or not self.insult_stems.isdisjoint(
            [token[:length] for length in STEM_LENGTHS]
        ):
            return Symbol.INSULT
        return Symbol.WORD

    def suspect_clauses(self, text: str) -> Iterator[tuple[str, list[Symbol]]]:
        """Yield each clause that may contain an insult or violent word, with its symbols. No other clause can match.

        Identical clauses and consecutive repeated tokens are deduplicated, so repetition does not inflate the score.
        """
        if self._may_have_cue(normalize_text(text)):
            for clause in dict.fromkeys(
                map(str.strip, _CLAUSE_END_PATTERN.split(text))
            ):
                if self._may_have_cue(normalized := normalize_text(clause)):
                    yield clause, [
                        self.symbol(token)
                        for token, _ in groupby(_TOKEN_PATTERN.findall(normalized))
                    ]
