"""Normalize obfuscated spellings, such as leetspeak (``1D!0T``) or Cyrillic homoglyphs, to a canonical form."""

import re
import unicodedata

import regex

# Lowercase Cyrillic, Greek and phonetic letters, keyed by the Latin letter that they or their uppercase forms resemble.
HOMOGLYPHS = {
    "a": "аαɑᴀ",
    "b": "вβʙ",
    "c": "сᴄ",
    "d": "ԁᴅ",
    "e": "еεᴇ",
    "g": "ɡɢ",
    "h": "нһʜ",
    "i": "іιıɪӏʟ",
    "j": "јᴊ",
    "k": "кκᴋ",
    "m": "мμᴍ",
    "n": "ηɴ",
    "o": "оοᴏ",
    "p": "рρᴘ",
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
# Matches one letter and its combining marks in a script written without spaces between words.
UNSPACED_LETTER = r"(?=\p{L})[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]\p{M}*"

_HOMOGLYPH_TABLE = str.maketrans(
    {glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs}
)
# Greek letters whose uppercase and lowercase forms resemble different Latin letters.
_AMBIGUOUS_GREEK_TABLE = str.maketrans("ΗΝΥ", "HNY")
# "1" can represent either "i" or "l", so both letters are normalized to "i".
_LEET_DIGIT_TABLE = str.maketrans("0134578", "oieastb")
_LEET_SYMBOL_TABLE = str.maketrans("@$!", "asi")
_LEET_SYMBOL_PATTERN = regex.compile(
    r"[@$]{1,2}(?=\w)|!(?<=\w!)(?=\w)|\$(?<=\w\$)\$?(?!\$)"
)
_INVISIBLE_CHAR_PATTERN = regex.compile(r"[\p{Cf}\u0300-\u036f]")
_WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")
_UNSPACED = regex.compile(UNSPACED_LETTER)
_BEYOND_LATIN = re.compile("[^\0-\xac\xae-\u012f]")
_GREEK = re.compile("[\u0370-\u03ff\u1f00-\u1fff]+")
_DIGIT = re.compile("[0-9]")
_LATIN_LETTER = re.compile("[A-Za-z]")


def fold(text: str) -> str:
    """Return the normalized, case-folded words of ``text``, separated and surrounded by single spaces.

    Precomposed accents are preserved because they distinguish words. Greek accents are stripped because uppercase
    Greek omits them. Numeric tokens are left as numbers. In scripts without spaces, each letter is treated as a word.
    """
    text = unicodedata.normalize("NFKC", text)
    text = _normalize_scripts(text) if _BEYOND_LATIN.search(text) else text.casefold()
    if any(symbol in text for symbol in "@$!"):
        text = _LEET_SYMBOL_PATTERN.sub(
            lambda match: match[0].translate(_LEET_SYMBOL_TABLE), text
        )
    words = text.replace(".", " ").replace(",", " ").split()
    if not "".join(words).isalpha():
        words = _WORD.findall(text)
    if _DIGIT.search(text):
        words = [
            (
                word
                if word.isalpha() or word.isdigit()
                else word.translate(_LEET_DIGIT_TABLE)
            )
            for word in words
        ]
    return " ".join(["", *words, ""]).replace("l", "i")


def _normalize_scripts(text: str) -> str:
    text = _INVISIBLE_CHAR_PATTERN.sub(
        "", _GREEK.sub(lambda match: unicodedata.normalize("NFD", match[0]), text)
    )
    if any(chr(codepoint) in text for codepoint in _AMBIGUOUS_GREEK_TABLE):
        text = _WORD.sub(lambda match: _normalize_greek_capitals(match[0]), text)
    return _UNSPACED.sub(
        r" \g<0> ",
        _INVISIBLE_CHAR_PATTERN.sub("", text.casefold()).translate(_HOMOGLYPH_TABLE),
    )


def _normalize_greek_capitals(word: str) -> str:
    """Replace ambiguous Greek capitals with their Latin homoglyphs if ``word`` is an obfuscated Latin word.

    In other words they are left unchanged, and are later normalized like their lowercase forms.
    """
    is_obfuscated = (
        _LATIN_LETTER.search(word)
        and word.casefold().translate(_HOMOGLYPH_TABLE).isascii()
    )
    return word.translate(_AMBIGUOUS_GREEK_TABLE) if is_obfuscated else word
