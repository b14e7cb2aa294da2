"""Normalise obfuscated spellings used to evade abusive-word filters."""

import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelrank.llm.batches import (
    CharacterTable,
    to_code_points,
    to_list_array,
    offsets_of,
    split_words,
)

# Cyrillic and Greek homoglyphs of each Latin letter.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "вВβΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "һнНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Leetspeak digits and symbols. "1" is ambiguous ("i" or "l"); see ``spelling_variants``.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEET_TABLE = str.maketrans(LEET_SUBSTITUTIONS)
# Symbols treated as punctuation rather than leetspeak: leading, trailing, or runs of three or more.
_PUNCTUATION = r"^[@!]+|[@$!]{3,}|!+$"
_INVISIBLE = 0


def _fold_character(character: str) -> int:
    if unicodedata.category(character) == "Cf":
        return _INVISIBLE
    if character in LEET_SUBSTITUTIONS or unicodedata.category(character)[0] in "LMN":
        return ord(_HOMOGLYPH_TO_LATIN.get(character) or character.lower()[0])
    return ord(" ")


_FOLD_TABLE = CharacterTable(_fold_character)


def fold_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase, deobfuscated words.

    Folds width and style variants and homoglyphs, removes invisible characters, and decodes
    leetspeak in words that contain a letter. Accents are preserved because they distinguish words
    in many languages.
    """
    folded = []
    for text in texts.to_pylist():
        code_points = _FOLD_TABLE(to_code_points(unicodedata.normalize("NFKC", text)))
        folded.append(str(code_points[code_points != _INVISIBLE], "utf-32-le"))
    words, n_words = split_words(pa.array(folded, pa.string()))

    encoded = words.dictionary_encode()
    has_leet = pc.match_substring_regex(
        encoded.dictionary, f"[{''.join(LEET_SUBSTITUTIONS)}]"
    )
    stripped = pc.replace_substring_regex(
        encoded.dictionary.filter(has_leet), _PUNCTUATION, ""
    )
    deobfuscated = pa.array(map(_decode_leet, stripped.to_pylist()), pa.string())
    words = pc.replace_with_mask(encoded.dictionary, has_leet, deobfuscated).take(
        encoded.indices
    )
    nonempty_idx = np.flatnonzero(pc.binary_length(words))
    return to_list_array(
        words.take(nonempty_idx), np.searchsorted(nonempty_idx, offsets_of(n_words))
    )


def spelling_variants(term: str) -> set[str]:
    """Return a folded term and variants with 1 replacing one i or l, every i, every l, or both."""
    single_substitutions = {
        f"{term[:i]}1{term[i + 1 :]}" for i, letter in enumerate(term) if letter in "il"
    }
    return {
        term,
        *single_substitutions,
        *(re.sub(pattern, "1", term) for pattern in ("i", "l", "[il]")),
    }


def _decode_leet(word: str) -> str:
    return word.translate(_LEET_TABLE) if any(map(str.isalpha, word)) else word
