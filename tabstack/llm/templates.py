"""Normalise texts into templates, replacing names, numbers and units with typed placeholders.

A token is a run of letters, a number or a unit symbol; case and punctuation are ignored. Each token
is stored as a 64-bit code: a hash of its text, with the token kind in the two lowest bits.

Any capitalised word may be a name, and consecutive ones are merged into a single name. This
heuristic fails on lowercased copies, so each text has two template variants: one with name
placeholders and one without.
"""

import re
import unicodedata
from dataclasses import dataclass

import numpy as np
from xxhash import xxh64_intdigest

from tabstack.hashing import mix64
from tabstack.llm.batches import Ragged
from tabstack.llm.words import WordEncoder

WORD, NAME, NUMBER, UNIT = range(4)
_KIND_BITS = 3

# English number words, and the units and currencies that are common in questions.
_NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
_UNIT_SIGNS = "$ € £ ¥ ₹ % °".split()
_UNIT_ABBREVIATIONS = (
    """mm cm m km ft yd mi mg g kg oz lb lbs ml gal ms sec secs min mins hr hrs
    mph kph kb mb gb tb hz kw kwh usd eur gbp""".split()
)
_UNITS_WITH_PLURAL = (
    """millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    yard mile acre hectare milligram gram kilogram ounce pound ton tonne milliliter millilitre liter
    litre cup pint quart gallon second minute hour day week month year cent dollar euro rupee degree
    watt volt joule calorie byte""".split()
)
_OTHER_UNITS = "inch inches foot feet yen percent celsius fahrenheit kelvin".split()

_KIND_BY_WORD = dict.fromkeys(_NUMBER_WORDS, NUMBER) | dict.fromkeys(
    [*_UNIT_SIGNS, *_UNIT_ABBREVIATIONS, *_OTHER_UNITS]
    + [unit + suffix for unit in _UNITS_WITH_PLURAL for suffix in ("", "s")],
    UNIT,
)

# Kana and Han are written without spaces, so each character is a separate token.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_TOKEN_PATTERN = re.compile(
    rf"[^\W\d_{_CJK_RANGES}]+|\d+(?:[.,:/]\d+)*|[{_CJK_RANGES}{re.escape(''.join(_UNIT_SIGNS))}]"
)
_WINDOW_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def token_reader(_=None) -> WordEncoder:
    """Create an encoder that converts UTF-8 texts to token codes."""
    return WordEncoder(lambda words: list(map(_encode_word, words)), "<u8")


def _encode_word(word: bytes) -> bytes:
    codes = b""
    for token in _TOKEN_PATTERN.findall(
        unicodedata.normalize("NFKC", word.decode(errors="replace"))
    ):
        casefolded = token.casefold()
        if token[0].isdigit():
            kind = NUMBER
        else:
            kind = _KIND_BY_WORD.get(casefolded, NAME if token[0].isupper() else WORD)
        codes += (xxh64_intdigest(casefolded.encode()) & ~_KIND_BITS | kind).to_bytes(
            8, "little"
        )
    return codes


@dataclass(frozen=True)
class Reading:
    """Tokens and their template symbols: the kind for placeholders, otherwise the token code."""

    tokens: Ragged
    symbols: np.ndarray
    is_slot: np.ndarray
    reads_names: bool

    @classmethod
    def both(cls, tokens: Ragged) -> tuple["Reading", "Reading"]:
        is_name = tokens.values & _KIND_BITS == NAME
        caseless = Ragged(tokens.values - is_name, tokens.offsets)
        return cls._of(caseless, reads_names=False), cls._of(tokens, reads_names=True)

    @classmethod
    def _of(cls, tokens: Ragged, reads_names: bool) -> "Reading":
        if reads_names:
            is_name = tokens.values & _KIND_BITS == NAME
            continues_name = np.zeros(len(is_name) + 1, bool)
            continues_name[1:-1] = is_name[:-1] & is_name[1:]
            continues_name[tokens.offsets] = False
            tokens = tokens.where(~continues_name[:-1])
        kinds = tokens.values & _KIND_BITS
        is_slot = kinds != WORD
        return cls(
            tokens, np.where(is_slot, kinds, tokens.values), is_slot, reads_names
        )

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash every sliding window of ``width`` symbols, including those crossing text boundaries.

        A window that is mostly placeholders, as in a numeric table, is too generic as a template.
        It is hashed by its tokens instead, so it only matches identical values.
        """
        n_windows = max(0, len(self.symbols) - width + 1)
        seed = 2 * width + self.reads_names
        hashes = np.full(n_windows, seed, np.uint64)
        n_slots = np.zeros(n_windows, np.min_scalar_type(width))
        for shift in range(width):
            hashes *= _WINDOW_MULTIPLIER
            hashes += self.symbols[shift : shift + n_windows]
            n_slots += self.is_slot[shift : shift + n_windows]
        generic = np.flatnonzero(n_slots > 2 * width // 3)
        hashes[generic] = seed
        for shift in range(width):
            hashes[generic] = (
                hashes[generic] * _WINDOW_MULTIPLIER
                + self.tokens.values[generic + shift]
            )
        return mix64(hashes)

    def slot_values(self, starts: np.ndarray, width: int) -> Ragged:
        """Return the token codes at the placeholder positions of each given window, in order."""
        positions = starts[:, None] + np.arange(width)
        is_slot = self.is_slot[positions]
        values = self.tokens.values[positions[is_slot]]
        return Ragged.of_lengths(values.view(np.int64), is_slot.sum(axis=1))
