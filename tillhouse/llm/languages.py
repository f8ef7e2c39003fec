"""Reference character and word frequencies for the languages supported by the quality rules."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple


class CharacterDistribution(NamedTuple):
    """Percentage of characters in each class. Uncased letters count as lowercase."""

    lower: float
    upper: float
    digit: float
    space: float
    punctuation: float
    symbol: float


class LanguageProfile(NamedTuple):
    """A language's character distribution and top word frequencies, as percentages of all words."""

    characters: CharacterDistribution
    words: Mapping[str, float]


def _parse_percentages(text: str) -> dict[str, float]:
    return {word: float(percent) for word, percent in map(str.split, text.split(","))}


# Approximate values for edited prose. Words are listed in descending order of frequency.
LANGUAGE_PROFILES = {
    "en": LanguageProfile(
        CharacterDistribution(76.5, 3.0, 0.8, 17.0, 2.5, 0.2),
        _parse_percentages(
            "the 6.0, of 3.2, and 2.8, to 2.5, a 2.1, in 1.9, is 1.0, that 1.0, it 0.9, for 0.9,"
            "was 0.8, on 0.7, with 0.7, as 0.7, be 0.6, by 0.5, at 0.5, this 0.5, are 0.4, from 0.4"
        ),
    ),
    "de": LanguageProfile(
        CharacterDistribution(77.0, 5.5, 0.8, 14.0, 2.5, 0.2),
        _parse_percentages(
            "der 3.2, die 3.1, und 2.6, in 1.7, den 1.1, von 1.0, zu 1.0, das 1.0, mit 0.9,"
            "sich 0.8, ist 0.8, des 0.7, auf 0.7, für 0.7, im 0.7, nicht 0.7, dem 0.6, ein 0.6,"
            "eine 0.6, als 0.5"
        ),
    ),
    "fr": LanguageProfile(
        CharacterDistribution(77.3, 2.2, 0.8, 16.0, 3.5, 0.2),
        _parse_percentages(
            "de 5.0, la 2.8, le 2.2, et 2.2, les 1.8, à 1.7, des 1.6, en 1.4, un 1.1, du 1.1,"
            "une 1.0, que 1.0, est 1.0, pour 0.8, qui 0.8, dans 0.8, par 0.6, sur 0.6, au 0.6,"
            "pas 0.6"
        ),
    ),
    "es": LanguageProfile(
        CharacterDistribution(77.8, 2.5, 0.8, 16.5, 2.2, 0.2),
        _parse_percentages(
            "de 6.5, la 4.0, que 3.0, el 3.0, en 2.8, y 2.7, a 2.1, los 1.7, se 1.3, del 1.2,"
            "las 1.1, un 1.1, por 1.0, con 1.0, no 1.0, una 0.9, su 0.7, para 0.7, es 0.7, al 0.6"
        ),
    ),
}
