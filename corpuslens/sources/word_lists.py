"""Built-in word lists, so that a CSV file can be analysed without preparing lookup tables."""

import re
from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from corpuslens.operators.frames import create_small_dataframe

# Default lexicon of common English sentiment words, keyed by polarity in thousandths. Adjectives
# are expanded to include their adverbs, verbs their regular inflections, and nouns their plurals.
ADJECTIVES = {
    1000: "amazing brilliant excellent fantastic magnificent outstanding perfect superb wonderful",
    800: "beautiful delightful happy impressive joyful proud splendid",
    700: "cheerful generous glad grateful nice pleasant successful",
    500: "brave clever decent effective honest hopeful reliable sincere smart strong wise",
    300: "calm helpful interesting peaceful safe useful",
    -300: "awkward boring slow strange",
    -500: "angry careless poor rude sad selfish unfair unhappy weak wrong",
    -700: "bad dangerous dishonest incompetent painful ridiculous shameful",
    -800: "corrupt cruel miserable nasty stupid useless",
    -1000: "appalling disastrous disgraceful disgusting dreadful horrible pathetic",
}
VERBS = {
    800: "admire adore delight inspire love",
    700: "celebrate congratulate enjoy excite praise succeed",
    500: "appreciate improve recommend thank welcome",
    300: "agree help hope respect support trust",
    -300: "confuse disagree doubt worry",
    -500: "annoy blame complain disappoint dislike fail fear frustrate suffer waste",
    -700: "cheat embarrass insult ruin threaten",
    -800: "abuse betray despise destroy hate",
}
NOUNS = {
    700: "success triumph victory",
    500: "achievement benefit winner",
    -300: "mistake problem",
    -500: "loser mess",
    -700: "failure liar scam scandal",
    -800: "disaster disgrace fraud idiot nightmare tragedy",
}
# Not expanded, because their other forms are irregular or differ in meaning ("awfully", "fairly").
FIXED_FORMS = {
    1000: "awesome best",
    800: "great greatest lovely",
    700: "good",
    500: "better fair win winning",
    300: "cool fine fun",
    -300: "difficult sorry tired unclear",
    -500: "fake lies worse",
    -700: "broken crazy shame sick ugly",
    -1000: "awful evil terrible worst",
}

# English spelling rules per suffix: word-ending patterns and replacements, in order of precedence.
SUFFIX_RULES = {
    "ly": {"(?<=b)le": "ly", "y": "ily", "(?<=ic)": "ally", "": "ly"},
    "s": {"(?<![aeiou])y": "ies", "(?<=s)": "es", "": "s"},
    "ed": {"(?<![aeiou])y": "ied", "e?": "ed"},
    "ing": {"(?<!e)e": "ing", "": "ing"},
}

# Negators and intensifiers, keyed by the percentage multiplier applied to the next word's score.
MODIFIERS = {
    -50: "aren't can't didn't doesn't don't hardly isn't never no not wasn't weren't won't",
    130: "absolutely deeply extremely incredibly really so totally truly very",
}

# The languages for which Spark ships stop words, by ISO 639-1 code.
STOP_WORD_LANGUAGES = {
    "da": "danish",
    "de": "german",
    "en": "english",
    "es": "spanish",
    "fi": "finnish",
    "fr": "french",
    "hu": "hungarian",
    "it": "italian",
    "nl": "dutch",
    "no": "norwegian",
    "pt": "portuguese",
    "ru": "russian",
    "sv": "swedish",
    "tr": "turkish",
}


def build_default_lexicon() -> dict[str, int]:
    """Map every form of each built-in sentiment word to its polarity in thousandths."""
    word_classes = (
        (ADJECTIVES, ["ly"]),
        (VERBS, ["s", "ed", "ing"]),
        (NOUNS, ["s"]),
        (FIXED_FORMS, []),
    )
    return {
        form: polarity
        for words_by_polarity, suffixes in word_classes
        for polarity, words in words_by_polarity.items()
        for word in words.split()
        for form in (word, *(_add_suffix(word, suffix) for suffix in suffixes))
    }


def _add_suffix(word: str, suffix: str) -> str:
    candidates = (
        (re.search(f"{pattern}$", word), ending)
        for pattern, ending in SUFFIX_RULES[suffix].items()
    )
    return next(word[: match.start()] + ending for match, ending in candidates if match)


class WordLists:
    """Lookup tables for language detection, sentiment scoring and stop-word removal."""

    # Trained character n-gram weights. If set, language detection uses them instead of stop words.
    profiles: DataFrame | None = None

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @cached_property
    def lexicon(self) -> DataFrame:
        entries = sorted(build_default_lexicon().items())
        return create_small_dataframe(self.spark, entries, "term string, milli int")

    @cached_property
    def modifiers(self) -> DataFrame:
        return self._table(MODIFIERS, "term string, pct int")

    @cached_property
    def stop_words(self) -> DataFrame:
        words_by_language = {
            code: " ".join(StopWordsRemover.loadDefaultStopWords(name))
            for code, name in STOP_WORD_LANGUAGES.items()
        }
        return self._table(words_by_language, "word string, lang string")

    def _table(self, words_by_value: dict, schema: str) -> DataFrame:
        rows = {
            (word, value)
            for value, words in words_by_value.items()
            for word in words.split()
        }
        return create_small_dataframe(self.spark, sorted(rows), schema)
