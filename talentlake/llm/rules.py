"""Text metrics and the heuristic quality filters based on them."""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from string import ascii_letters, ascii_uppercase

from talentlake.llm.words import WHITE_SPACE

_SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_BULLETS = tuple(marker.encode() for marker in ("-", "*", "•", "‣", "●"))
_ELLIPSES = tuple(marker.encode() for marker in ("...", "…"))
_ASCII_NON_LETTERS = bytes(
    code
    for code in range(128)
    if chr(code) not in ascii_letters and code not in WHITE_SPACE
)


class TextMetrics:
    """Lazily computed metrics for a UTF-8 text. Words are split on ASCII whitespace."""

    def __init__(self, data: bytes):
        self.data = data

    def count(self, characters: bytes) -> int:
        """Count the bytes of the text that appear in `characters`."""
        return len(self.data) - len(self.data.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines of the text."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Total number of code points in words."""
        return len(self.data) - self.count(WHITE_SPACE + _UTF8_CONTINUATIONS)

    @cached_property
    def n_symbols(self) -> int:
        return self.count(_SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_dup_line_bytes(self) -> int:
        """Number of bytes in lines that duplicate an earlier line."""
        return sum(map(len, self.lines)) - sum(map(len, set(self.lines)))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a word trigram that occurs more than once."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        repeat_starts = [
            start for start, count in enumerate(map(counts.get, trigrams)) if count > 1
        ]
        return 3 + sum(
            min(3, start - prev_start)
            for prev_start, start in zip(repeat_starts, repeat_starts[1:])
        )

    @cached_property
    def n_letter_words(self) -> int:
        """Number of words containing an ASCII letter or any non-ASCII character."""
        return len(self.data.translate(None, _ASCII_NON_LETTERS).split())


@dataclass(frozen=True)
class Rule:
    """A named quality filter. Its `rejects` predicate must handle any text, regardless of which rules ran before it."""

    name: str
    rejects: Callable[[TextMetrics], bool]


def _share_of_lines(text: TextMetrics, predicate: Callable[[bytes], bool]) -> float:
    return sum(predicate(line.strip()) for line in text.lines) / max(len(text.lines), 1)


MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

DEFAULT_RULES = (
    Rule("too_short", lambda text: text.n_words < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda text: 100 * text.n_repeat_words > MAX_REPEATED_PERCENT * text.n_words,
    ),
    Rule(
        "repeated_lines", lambda text: 10 * text.n_dup_line_bytes > 3 * len(text.data)
    ),
    Rule(
        "odd_word_length",
        lambda text: not 3 * text.n_words <= text.word_chars <= 10 * text.n_words,
    ),
    Rule("many_symbols", lambda text: 10 * text.n_symbols > text.n_words),
    Rule("few_letter_words", lambda text: 10 * text.n_letter_words < 8 * text.n_words),
    Rule(
        "shouting",
        lambda text: 10 * text.count(ascii_uppercase.encode()) > 3 * text.word_chars,
    ),
    Rule(
        "bullet_lines",
        lambda text: _share_of_lines(text, lambda line: line.startswith(_BULLETS))
        > 0.9,
    ),
    Rule(
        "cut_off_lines",
        lambda text: _share_of_lines(text, lambda line: line.endswith(_ELLIPSES)) > 0.3,
    ),
)
