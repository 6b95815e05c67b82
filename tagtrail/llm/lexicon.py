"""Lexer for the clause grammar: maps words and punctuation to the grammar's input symbols."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc

from tagtrail.llm.clause_grammar import (
    ALPHABET,
    END,
    INSULT,
    LINE,
    NEGATION,
    PAUSE,
    QUOTE,
    REPORT,
    TARGET,
    THREAT,
    WORD,
)

# Common words of each class in English, German, French and Spanish. Corpus-specific insults are learned from labels.
_SEED_WORDS = {
    INSULT: """
        idiot idiots moron morons imbecile cretin stupid bastard asshole scumbag dumbass
        dummkopf arschloch trottel mistkerl connard salaud abruti crétin imbécile idiota imbécil estúpido cabrón""",
    THREAT: """
        kill murder stab shoot strangle hurt punch
        töten töte umbringen erschießen tuer tuerai frapper égorger matar mataré matarte apuñalar""",
    TARGET: "you your yours yourself him her them du dich dir euch tu toi te vous tú ti eres usted",
    NEGATION: "not no never nobody neither nor cannot nicht kein keine nie niemals pas jamais nunca jamás",
    REPORT: "said says told wrote called claimed quoted sagte nannte schrieb disait écrit traité dijo llamó escribió",
}

# A term ending in this wildcard matches any longer word with the same prefix, which covers inflected forms.
STEM_WILDCARD = "*"
STEM_LENGTHS = range(4, 9)

_LINE_BREAK_MARKER = "¶"
_PUNCTUATION = {
    **dict.fromkeys(".!?;…。", (END,)),
    **dict.fromkeys(",:", (PAUSE,)),
    **dict.fromkeys('"“”„«»', (QUOTE,)),
    _LINE_BREAK_MARKER: (END, LINE),
}
WORD_PATTERN = re.compile(r"[^\W\d_]+")
_TOKEN_RE = re.compile(rf"{WORD_PATTERN.pattern}|[{''.join(_PUNCTUATION)}]")
_SYMBOL_CODES = {symbol: code for code, symbol in enumerate(ALPHABET)}


def _get_seed_word_classes() -> dict[str, str]:
    return {
        word: symbol for symbol, words in _SEED_WORDS.items() for word in words.split()
    }


@dataclass(frozen=True)
class Lexicon:
    """A mapping from lowercase words to their classes, plus stems that match additional insults."""

    classes: Mapping[str, str] = field(default_factory=_get_seed_word_classes)
    stems: frozenset[str] = frozenset()

    def offences(self) -> list[str]:
        """Return the words classified as insults or threats."""
        return [
            word for word, symbol in self.classes.items() if symbol in (INSULT, THREAT)
        ]

    def revised(
        self, insults: Iterable[str], allowlist: Iterable[str] = ()
    ) -> "Lexicon":
        """Return a copy with `insults` (words or stems) added and `allowlist` entries classified as plain words."""
        terms = set(insults)
        stems = {term for term in terms if term.endswith(STEM_WILDCARD)}
        classes = {
            **dict.fromkeys(terms - stems, INSULT),
            **self.classes,
            **dict.fromkeys(allowlist, WORD),
        }
        return Lexicon(
            classes, self.stems | {stem.removesuffix(STEM_WILDCARD) for stem in stems}
        )

    def has_stem(self, word: str) -> bool:
        """Return whether an insult stem is a proper prefix of the word."""
        return any(
            word[:length] in self.stems for length in STEM_LENGTHS if length < len(word)
        )

    def read(self, tokens: list[bytes]) -> list[bytes]:
        """Encode each token from `split_tokens` as the indices of its symbols in the grammar's alphabet."""
        stem_prefixes = {stem[: STEM_LENGTHS[0]] for stem in self.stems}
        codes = {
            lexeme: bytes(map(_SYMBOL_CODES.get, symbols))
            for lexeme, symbols in _PUNCTUATION.items()
        }
        codes |= {
            word: bytes([_SYMBOL_CODES[symbol]])
            for word, symbol in self.classes.items()
        }
        word_code = bytes([_SYMBOL_CODES[WORD]])
        insult_code = bytes([_SYMBOL_CODES[INSULT]])

        def encode_by_stem(lexeme: str) -> bytes:
            return (
                insult_code
                if lexeme[: STEM_LENGTHS[0]] in stem_prefixes and self.has_stem(lexeme)
                else word_code
            )

        lexemes_per_token = (
            _TOKEN_RE.findall(normalize_text(token)) for token in tokens
        )
        return [
            b"".join(
                [codes.get(lexeme) or encode_by_stem(lexeme) for lexeme in lexemes]
            )
            for lexemes in lexemes_per_token
        ]


def normalize_text(text: bytes) -> str:
    """Decode and lowercase a text, and expand contracted negations."""
    return (
        text.decode(errors="replace")
        .lower()
        .replace("n’t", " not")
        .replace("n't", " not")
    )


def split_tokens(texts: pa.Array) -> pa.ListArray:
    """Split texts on whitespace into binary tokens, emitting a marker token for each line break."""
    marked = pc.replace_substring(texts.fill_null(""), "\n", f" {_LINE_BREAK_MARKER} ")
    return pc.ascii_split_whitespace(marked).cast(pa.list_(pa.binary()))
