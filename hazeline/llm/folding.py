"""Normalize obfuscation that evades word lists: homoglyphs, diacritics, leetspeak and invisible characters."""

from __future__ import annotations

import re
import unicodedata

from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)

# Maps each Latin letter to the Cyrillic, Greek and phonetic letters that resemble it in upper or lower case.
HOMOGLYPHS = {
    "a": "аαɑᴀ",
    "b": "вβʙ",
    "c": "сᴄ",
    "d": "ԁđᴅ",
    "e": "еεᴇ",
    "g": "ɡɢ",
    "h": "нһʜ",
    "i": "іιıɪ",
    "j": "јᴊ",
    "k": "кκᴋ",
    "l": "ӏłʟ",
    "m": "мᴍ",
    "n": "ηɴ",
    "o": "оοøᴏ",
    "p": "рρᴘ",
    "q": "ԛ",
    "r": "ʀ",
    "s": "ѕꜱ",
    "t": "тτᴛ",
    "u": "υᴜ",
    "v": "νᴠ",
    "w": "ԝωᴡ",
    "x": "хχ",
    "y": "уγʏ",
    "z": "ζᴢ",
}
# Leetspeak substitutions: digits and symbols used in place of letters.
SUBSTITUTES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "@": "a",
    "$": "s",
    "!": "i",
}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LETTER_TRANSLATION = str.maketrans(SUBSTITUTES)
_NUMBER_TRANSLATION = str.maketrans("@$!", "   ")
_LEETSPEAK_PATTERN = re.compile("[0-9@$!]+")


class TextNormalizer(dict):
    """Text normalizer that caches the replacement for each code point."""

    def fold(self, text: str) -> str:
        """Normalize text to plain lowercase words separated by single spaces.

        Digits and symbols are converted to letters only when adjacent to a letter, so numbers are preserved. ``@``
        and ``!`` are converted only inside a word. Each ideograph is treated as a separate word.
        """
        return " ".join(
            _LEETSPEAK_PATTERN.sub(
                _decode_leetspeak, f" {text.translate(self)} "
            ).split()
        )

    def __missing__(self, code_point: int) -> str:
        decomposed = unicodedata.normalize("NFKD", chr(code_point)).casefold()
        return self.setdefault(
            code_point, "".join(map(_normalize_character, decomposed))
        )


def _normalize_character(character: str) -> str:
    category = unicodedata.category(character)
    if (
        category == "Cf"
        or "\u0300" <= character <= "\u036f"
        or "\ufe00" <= character <= "\ufe0f"
    ):
        return ""
    if category[0] not in "LMN" and character not in SUBSTITUTES:
        return " "
    if unicodedata.name(character, "").startswith(("CJK", "HIRAGANA", "KATAKANA")):
        return f" {character} "
    return _HOMOGLYPH_TO_LATIN.get(character, character)


def _decode_leetspeak(run: re.Match) -> str:
    after_letter = run.string[run.start() - 1].isalpha()
    before_letter = run.string[run.end()].isalpha()
    if not (after_letter or before_letter):
        return run[0].translate(_NUMBER_TRANSLATION)
    trimmed = run[0] if after_letter else run[0].lstrip("@!")
    return (
        trimmed if before_letter else trimmed.partition("!")[0].rstrip("@")
    ).translate(_LETTER_TRANSLATION)
