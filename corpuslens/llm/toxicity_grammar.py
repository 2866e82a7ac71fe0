"""A weighted finite-state grammar for detecting abusive clauses.

Words are mapped to a small set of symbols, which pass through a cascade of five transducers:
insult, threat, target, negation and reported speech. Each outputs a symbol and an optional label.
They are composed into one deterministic transducer. Each label has a log-odds weight. A match's
weight is the sum of its label weights, and a text is scored by its highest-weighted match.

For example, "you are trash" is toxic, while "take out the trash", "you are not an idiot" and
"he called me an idiot" are not.
"""

import math
import re
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

# English words for each symbol. Entries ending in * are stems. An insult is offensive on its
# own; an epithet is offensive only when it targets someone.
ENGLISH_WORDS = {
    "insult": """asshole* bastard* bitch* cretin* dickhead* dimwit* dumbass* fucker* halfwit* idiot
        idiots imbecile* jackass* moron morons motherfucker* nitwit* scumbag* slut* whore whores""",
    "epithet": """brainless clown clowns coward cowards creep disgusting dumb filth filthy fool
        fools freak garbage ignorant jerk liar loser losers parasite pathetic pig pigs scum stupid
        trash ugly useless vermin vile worthless""",
    "intent": "deserve deserves go going gonna hope i'll let's must shall should wanna we'll will",
    "harm": "beat burn choke destroy die hang hurt kill murder punch rape shoot stab strangle",
    "target": "ur y'all you you'll you're you've",
    "filler": "a absolute all an are be being complete just look really so such total very",
    "reflexive": "yourself yourselves",
    "negator": """ain't aren't can't didn't doesn't don't hardly isn't never no nobody not
        shouldn't wasn't weren't won't wouldn't""",
    "speaker": "i we",
    "report": "alleged called calls claimed claims posted quoted said says shouted told wrote",
    "quote": '" “ ” « »',
    "pause": ", : but",
    "stop": ". ! ? ;",
}

# Label weights in log-odds. "unmatched" applies to texts with no matches. "repeated" is scaled by
# the log of the direct match count. "diluted" is scaled by the log of the text length and applies
# only to epithets, since long texts contain ambiguous words by chance.
DEFAULT_WEIGHTS = {
    "insult": 1.5,
    "epithet": -2.0,
    "threat": -1.5,
    "aimed": 3.5,
    "negated": -6.5,
    "reported": -6.0,
    "unmatched": -4.0,
    "repeated": 0.5,
    "diluted": 0.0,
}

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_TOKEN = re.compile(rf'{WORD.pattern}|["“”«»,:.!?;\n]|\Z')
_ABUSE_LABELS = ("insult", "epithet", "threat")
_MITIGATING_LABELS = {"negated", "reported"}
_MAX_SCOPE_WORDS = 5
_SHORT_TEXT_THRESHOLD = 2000
_MAX_TRIGGER_PATTERN_LENGTH = 20_000

Transition = tuple[Hashable, str, str | None]
Transducer = Callable[[Hashable, str], Transition]
Arcs = list[dict[str, tuple[int, tuple[str, ...]]]]


def insults(state: int, symbol: str) -> Transition:
    """Rewrite insults and epithets as abuse."""
    return (
        (state, "abuse", symbol)
        if symbol in ("insult", "epithet")
        else (state, symbol, None)
    )


def threats(state: int | str, symbol: str) -> Transition:
    """Rewrite harm as abuse shortly after an intent word, or in phrases like "hurt yourself"."""
    intent_scope = 0 if state == "after harm" else state
    if (symbol == "harm" and intent_scope) or (
        symbol == "reflexive" and state == "after harm"
    ):
        return 0, "abuse" if symbol == "harm" else "aimed abuse", "threat"
    if symbol == "harm":
        return "after harm", "word", None
    return _advance_scope(intent_scope, symbol, "intent"), symbol, None


def targets(state: int, symbol: str) -> Transition:
    """Label abuse that occurs near a second-person pronoun.

    The state is the remaining scope: negative after untargeted abuse, positive after a target.
    A target's scope spans several fillers, as in "you are such a", but only one ordinary word.
    """
    if symbol == "aimed abuse" or (symbol == "abuse" and state > 0):
        return _MAX_SCOPE_WORDS, "abuse", "aimed"
    if symbol == "abuse":
        return -3, symbol, None
    if symbol in ("target", "reflexive"):
        return _MAX_SCOPE_WORDS, symbol, "aimed" if state < 0 else None
    if symbol == "stop":
        return 0, symbol, None
    return (
        state + 1 if state < 0 else max(state - (3 if symbol == "word" else 1), 0),
        symbol,
        None,
    )


def negation(state: int, symbol: str) -> Transition:
    """Label abuse that falls within the scope of a preceding negator."""
    label = "negated" if state and symbol == "abuse" else None
    return _advance_scope(state, symbol, "negator"), symbol, label


def reported_speech(state: int | str, symbol: str) -> Transition:
    """Label abuse attributed to someone else, up to the end of the sentence or quotation."""
    label = (
        "reported" if symbol == "abuse" and state in ("reporting", "quoting") else None
    )
    match state, symbol:
        case ("quoting", "quote") | ("reporting", "stop"):
            return 0, symbol, None
        case "reporting", "quote":
            return "quoting", symbol, None
        case "reporting" | "quoting", _:
            return state, symbol, label
        case 0, "report":
            return "reporting", symbol, None
    return "after speaker" if symbol == "speaker" else 0, symbol, None


def _advance_scope(words_left: int, symbol: str, trigger_symbol: str) -> int:
    """Return the number of words left in the scope of ``trigger_symbol``; punctuation ends it."""
    if symbol == trigger_symbol:
        return _MAX_SCOPE_WORDS
    return 0 if symbol in ("pause", "stop") else max(words_left - 1, 0)


def compose_transducers(
    transducers: Sequence[Transducer], symbols: Sequence[str]
) -> Arcs:
    """Compose transducers into a transition table over their reachable product states.

    Each transducer starts in state 0 and consumes the output of the previous one.
    ``arcs[state][symbol]`` holds the next state and the labels that the arc emits.
    """
    states = [(0,) * len(transducers)]
    state_ids = {states[0]: 0}
    arcs: Arcs = []
    for state in states:
        arcs.append({})
        for symbol in symbols:
            next_state = ()
            labels = ()
            current_symbol = symbol
            for transducer, substate in zip(transducers, state):
                substate, current_symbol, label = transducer(substate, current_symbol)
                next_state += (substate,)
                labels += (label,) if label else ()
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            arcs[-1][symbol] = (state_ids[next_state], labels)
    return arcs


class Clause(NamedTuple):
    """A matched sentence, with its offsets in code points and the labels of each match."""

    start: int
    end: int
    matches: list[tuple[str, ...]]


class Reading(NamedTuple):
    """The scoring inputs for a text: matched patterns, direct match count and length."""

    patterns: list[tuple[str, ...]]
    n_direct: int
    length: int

    @classmethod
    def of(cls, clauses: list[Clause], length: int) -> "Reading":
        matches = [labels for clause in clauses for labels in clause.matches]
        n_direct = sum(map(_MITIGATING_LABELS.isdisjoint, matches))
        return cls(sorted(set(matches)), n_direct, length if matches else 0)

    def features(self) -> list[dict[str, float]]:
        """Return the feature values for each pattern, keyed by weight name."""
        repetition_factor = math.log(max(self.n_direct, 1))
        length_factor = math.log1p(self.length / _SHORT_TEXT_THRESHOLD)
        return [
            dict.fromkeys(labels, 1.0)
            | {
                "repeated": repetition_factor,
                "diluted": length_factor * ("epithet" in labels),
            }
            for labels in self.patterns
        ] or [{"unmatched": 1.0}]


class Lexicon:
    """A lookup table that maps words and stems to values."""

    def __init__(self, entries: Mapping[str, Hashable]):
        self.entries = dict(entries)
        self._stem_lengths = sorted(
            {len(e) - 1 for e in entries if e.endswith("*")}, reverse=True
        )

    def values(self, word: str) -> list:
        """Return the values for the word and its stems, most specific first."""
        terms = [word, *(word[:n] + "*" for n in self._stem_lengths if n <= len(word))]
        return [self.entries[term] for term in terms if term in self.entries]


class Grammar:
    """The composed transducer with its lexicon and weights.

    ``words`` maps additional lowercase words or stems to symbols. ``weights`` overrides the
    default weights.
    """

    def __init__(
        self,
        words: Mapping[str, str] | None = None,
        weights: Mapping[str, float] | None = None,
    ):
        self.words = dict(words or {})
        self.weights = DEFAULT_WEIGHTS | dict(weights or {})
        builtin_words = {
            word: symbol
            for symbol, text in ENGLISH_WORDS.items()
            for word in text.split()
        }
        self._lexicon = Lexicon(builtin_words | self.words | {"\n": "stop", "": "stop"})
        self._arcs = compose_transducers(
            [insults, threats, targets, negation, reported_speech],
            [*ENGLISH_WORDS, "word"],
        )
        abuse_patterns = (
            (
                re.escape(word[:-1])
                if word.endswith("*")
                else re.escape(word) + "(?:[^a-z]|$)"
            )
            for word, symbol in self._lexicon.entries.items()
            if symbol in ("insult", "epithet", "harm")
        )
        prefilter = f"(?:^|[^a-z])(?:{'|'.join(abuse_patterns)})"
        # A very large regex is slow or fails to compile. An empty one disables the prefilter.
        self._triggers = (
            prefilter if len(prefilter) <= _MAX_TRIGGER_PATTERN_LENGTH else ""
        )

    def clauses(self, texts: pa.Array) -> Iterator[list[Clause]]:
        """Yield each text's matched clauses. Texts with no abusive words skip the transducer."""
        texts = normalize_texts(texts)
        symbol_cache: dict[str, str] = {}
        for text, may_match in zip(
            texts, pc.match_substring_regex(texts, self._triggers)
        ):
            yield (
                list(self._run(text.as_py(), symbol_cache)) if may_match.as_py() else []
            )

    def weight(self, labels: Sequence[str]) -> float:
        return sum(self.weights[label] for label in labels)

    def score(self, reading: Reading) -> float:
        """Return the probability that a text is toxic."""
        log_odds = max(
            sum(self.weights[name] * value for name, value in features.items())
            for features in reading.features()
        )
        return (1 + math.tanh(log_odds / 2)) / 2

    def _run(self, text: str, symbol_cache: dict[str, str]) -> Iterator[Clause]:
        state, start, matches = 0, None, []
        for token in _TOKEN.finditer(text):
            if (symbol := symbol_cache.get(token[0])) is None:
                symbols = self._lexicon.values(token[0]) or ["word"]
                symbol = symbol_cache[token[0]] = (
                    "insult" if "insult" in symbols else symbols[0]
                )
            if start is None:
                start = token.start()
            state, labels = self._arcs[state][symbol]
            if labels and labels[0] in _ABUSE_LABELS:
                matches.append(labels)
            elif labels:
                matches[-1] += labels
            if symbol == "stop":
                if matches:
                    yield Clause(start, token.end(), matches)
                start, matches = None, []
            # Reset at newlines so an unclosed quote does not mark later lines as reported speech.
            if token[0] == "\n":
                state = 0


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace curly apostrophes, preserving character offsets."""
    return pc.replace_substring(pc.utf8_lower(texts), "’", "'")
