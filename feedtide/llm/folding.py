"""Normalise words that have been obfuscated to evade a filter."""

import re
import unicodedata

# Cyrillic, Greek and Latin homoglyphs of ASCII letters.
_HOMOGLYPHS = {
    "a": "АаΑαɑᴀ",
    "b": "ВвЬьΒβʙ",
    "c": "СсϹϲᴄ",
    "d": "Ԁԁđᴅ",
    "e": "ЕеΕεᴇ",
    "g": "ɡɢ",
    "h": "НнҺһΗʜ",
    "i": "ІіΙιıɪ",
    "j": "Јјϳᴊ",
    "k": "КкΚκᴋ",
    "l": "ӀӏŁłʟ",
    "m": "МмΜᴍ",
    "n": "Νηɴ",
    "o": "ОоΟοØøᴏ",
    "p": "РрΡρᴘ",
    "q": "Ԛԛ",
    "r": "ʀ",
    "s": "Ѕѕꜱ",
    "t": "ТтΤτᴛ",
    "u": "υμᴜ",
    "v": "νᴠ",
    "w": "Ԝԝωᴡ",
    "x": "ХхΧχ",
    "y": "УуΥγʏ",
    "z": "Ζᴢ",
}

# Leetspeak digits and symbols. A 1 may also stand for an l.
_DIGITS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
_SIGNS = {"@": "a", "$": "s", "!": "i"}

# Match mid-word symbols or a leading $. Elsewhere they are punctuation; a leading @ is a mention.
_SIGN_AS_LETTER = re.compile(r"[@$!](?=\w)(?:(?<=\w.)|(?<=\$))")


class FoldingTable(dict):
    """A translation table that lazily computes and caches the folded form of each code point."""

    def __init__(self) -> None:
        super().__init__(str.maketrans(_DIGITS))
        for letter, homoglyphs in _HOMOGLYPHS.items():
            self.update(dict.fromkeys(map(ord, homoglyphs), letter))

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        normalised = unicodedata.normalize("NFKD", character)
        if normalised == character:
            normalised = character.casefold()
        if normalised != character:
            folded = normalised.translate(self)
        elif unicodedata.category(character) in ("Mn", "Mc", "Me", "Cf"):
            folded = ""
        else:
            folded = character if character.isalnum() else " "
        self[code_point] = folded
        return folded

    def words(self, text: str | None) -> list[str]:
        """Split into words, folding case, accents, invisible characters, homoglyphs and leetspeak."""
        substituted = _SIGN_AS_LETTER.sub(lambda match: _SIGNS[match[0]], text or "")
        return substituted.translate(self).split()
