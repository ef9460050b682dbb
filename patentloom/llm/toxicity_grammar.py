"""A weighted grammar of abusive clauses, composed of five transducers.

A clause matches once for each word that can be tagged as an insult or a threat. Each transducer
scores one feature of the match, so "you are an idiot" scores higher than an isolated "idiot", while
"you are not an idiot" and "she said he was an idiot" score close to zero.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patentloom.llm.batches import Kernel, WordCache, flatten_lists, lengths_to_offsets
from patentloom.llm.transducers import Arc, Symbol, Transducer

ALPHABET = (
    OTHER := "other",
    INSULT := "insult",
    INTENSIFIER := "intensifier",
    HARM := "harm",
    INTENT := "intent",
    TARGET := "target",
    NEGATION := "negation",
    REPORT := "report",
    QUOTE := "quote",
    # Output symbols that the first two transducers use to tag the matched word.
    SLUR := "slur",
    THREAT := "threat",
)

# English lexicon by word class. Additional insults in any language are learned from labels.
WORD_CLASSES = {
    INSULT: """
        asshole bastard clown coward cretin creep degenerate disgusting dumb dumbass filth fool
        freak idiot idiotic idiots imbecile jerk loser losers moron morons pathetic pig scum scumbag
        stupid trash ugly useless vermin worthless
    """,
    INTENSIFIER: "absolute bloody complete damn fucking really so such total totally utter very",
    HARM: "beat burn choke destroy hurt kill murder punch shoot stab strangle",
    INTENT: "deserve deserves gonna i'll i'm shall should we'll will",
    TARGET: "he her him she them they u ya you you're your yours yourself yourselves",
    NEGATION: """
        ain't aren't can't didn't doesn't don't hardly isn't neither never no nobody nor not wasn't
        weren't won't wouldn't
    """,
    REPORT: "according alleged called claimed claims quoted reported said says shouted told wrote",
}
QUOTE_MARKS = '"“”„«»'
CLAUSE_ENDS = ".!?;。！？"

# Weight multipliers for each feature, and context window sizes in words.
INTENSIFIED = 1.5
WITHOUT_INTENT = 0.2
NEGATED = 0.05
REPORTED = 0.1
AIMED = {SLUR: 4.0, THREAT: 6.0}
UNAIMED = {SLUR: 1.0, THREAT: 0.2}
INTENT_REACH = 4
TARGET_REACH = 4
NEGATION_REACH = 3
REPORT_REACH = 8

WORD = r"[^\W\d_]+(?:'[^\W\d_]+)?"
STEM_LETTERS = range(3, 9)
_TOKEN = re.compile(rf"{WORD}|[{QUOTE_MARKS}{CLAUSE_ENDS}]")
_PLAIN, _CLAUSE_END = 0, 1


def terms_of(word: str) -> list[str]:
    """Return a word's lexicon keys: the word, then its stems ending in ``*``, longest first."""
    return [
        word,
        *(f"{word[:size]}*" for size in reversed(STEM_LETTERS) if size < len(word)),
    ]


def _update_cue_window(
    reach: int, symbol: Symbol, cue: Symbol, window_size: int
) -> int:
    """Return the number of words left in the cue's window after consuming ``symbol``."""
    return window_size if symbol == cue else max(reach - 1, 0)


def _insult_arcs(intensified: bool, symbol: Symbol) -> Iterator[Arc]:
    """Tag an insult, boosting its weight if it directly follows an intensifier."""
    if symbol == INSULT:
        yield SLUR, False, INTENSIFIED if intensified else 1.0
    else:
        yield symbol, symbol == INTENSIFIER, 1.0


def _threat_arcs(reach: int, symbol: Symbol) -> Iterator[Arc]:
    """Tag a harm verb as a threat, down-weighting it unless it closely follows an intent cue."""
    if symbol == HARM:
        yield THREAT, 0, 1.0 if reach else WITHOUT_INTENT
    else:
        yield symbol, _update_cue_window(reach, symbol, INTENT, INTENT_REACH), 1.0


def _target_arcs(state: tuple[Symbol | None, int], symbol: Symbol) -> Iterator[Arc]:
    """Accept exactly one tagged word, boosting it if a target pronoun is nearby on either side."""
    tag, reach = state
    if symbol in AIMED:
        if tag is None and reach:
            yield symbol, (symbol, 0), AIMED[symbol]
        elif tag is None:
            yield symbol, (symbol, TARGET_REACH), UNAIMED[symbol]
    elif tag is None:
        yield symbol, (
            None,
            _update_cue_window(reach, symbol, TARGET, TARGET_REACH),
        ), 1.0
    elif symbol == TARGET and reach:
        yield symbol, (tag, 0), AIMED[tag] / UNAIMED[tag]
    else:
        yield symbol, (tag, max(reach - 1, 0)), 1.0


def _negation_arcs(reach: int, symbol: Symbol) -> Iterator[Arc]:
    """Heavily down-weight a tagged word that closely follows a negation."""
    weight = NEGATED if reach and symbol in AIMED else 1.0
    yield symbol, _update_cue_window(reach, symbol, NEGATION, NEGATION_REACH), weight


def _reported_speech_arcs(state: tuple[bool, int], symbol: Symbol) -> Iterator[Arc]:
    """Down-weight a tagged word inside quotation marks or after a reporting verb."""
    quoted, reach = state
    weight = REPORTED if (quoted or reach) and symbol in AIMED else 1.0
    reach = _update_cue_window(reach, symbol, REPORT, REPORT_REACH)
    yield symbol, (quoted != (symbol == QUOTE), reach), weight


def build_clause_grammar() -> Transducer:
    """Compose the insult, threat, target, negation and reported-speech transducers."""
    cascade = [
        Transducer.explore(ALPHABET, False, _insult_arcs, lambda state: 1),
        Transducer.explore(ALPHABET, 0, _threat_arcs, lambda state: 1),
        Transducer.explore(
            ALPHABET, (None, 0), _target_arcs, lambda state: state[0] is not None
        ),
        Transducer.explore(ALPHABET, 0, _negation_arcs, lambda state: 1),
        Transducer.explore(
            ALPHABET, (False, 0), _reported_speech_arcs, lambda state: 1
        ),
    ]
    return reduce(Transducer.compose, cascade)


class ClauseMatcher:
    """Applies the grammar to texts. ``insults`` maps extra :func:`terms_of` terms to weights."""

    RETURNS = "evidence double, clauses long, words long"

    def __init__(self, insults: Mapping[str, float]) -> None:
        self._grammar = build_clause_grammar()
        # Abusive words also get a neutral reading, so other words in the clause can still match.
        readings = {
            term: ((OTHER, 1.0), (INSULT, weight)) for term, weight in insults.items()
        }
        readings |= {mark: ((QUOTE, 1.0),) for mark in QUOTE_MARKS}
        for symbol, words in WORD_CLASSES.items():
            neutral = ((OTHER, 1.0),) if symbol in (INSULT, HARM) else ()
            readings |= dict.fromkeys(words.split(), (*neutral, (symbol, 1.0)))
        self._readings = [((OTHER, 1.0),), (), *readings.values()]
        self._entries = {
            term: entry for entry, term in enumerate(readings, _CLAUSE_END + 1)
        }
        self._entries |= dict.fromkeys(CLAUSE_ENDS, _CLAUSE_END)
        self._stem_openings = {term[: STEM_LETTERS.start] for term in insults}
        self._can_match = np.array([len(options) > 1 for options in self._readings])

    def kernel(self) -> Kernel:
        """Return a kernel that maps each non-null text to its number of matched ``clauses``, their
        total weight (``evidence``), and its number of ``words``."""
        cache = WordCache(self._look_up)

        def match(texts: pa.Array) -> pa.Array:
            chunks = pc.ascii_split_whitespace(pc.replace_substring(texts, "\n", " . "))
            entries, offsets = flatten_lists(cache(chunks))
            return self._match_clauses(entries.to_numpy(), offsets)

        return match

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        """Return lexicon ids for the words and punctuation in each whitespace-delimited chunk."""

        def look_up_token(token: str) -> int:
            if token[: STEM_LETTERS.start] not in self._stem_openings:
                return self._entries.get(token, _PLAIN)
            matches = (
                self._entries[term] for term in terms_of(token) if term in self._entries
            )
            return next(matches, _PLAIN)

        tokens = map(_TOKEN.findall, normalize_texts(chunks).to_pylist())
        return pa.array(
            [list(map(look_up_token, chunk)) for chunk in tokens], pa.list_(pa.int32())
        )

    def _match_clauses(self, entries: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Score each text's clauses, skipping those with no abusive word as they cannot match."""
        is_end = entries == _CLAUSE_END
        bounds = np.union1d(offsets, np.flatnonzero(is_end) + 1)
        clauses = np.unique(
            bounds.searchsorted(np.flatnonzero(self._can_match[entries]), "right")
        )
        starts = bounds[clauses - 1]
        stops = bounds[clauses]
        weights = [
            self._grammar.weigh(self._readings[entry] for entry in entries[start:stop])
            for start, stop in zip(starts, stops - is_end[stops - 1], strict=True)
        ]
        text_ids = offsets.searchsorted(starts, "right") - 1
        num_texts = len(offsets) - 1
        columns = {
            "evidence": np.bincount(text_ids, weights, num_texts).astype(np.float64),
            "clauses": np.bincount(text_ids, minlength=num_texts),
            "words": np.diff(lengths_to_offsets(~is_end)[offsets]),
        }
        return pa.record_batch(columns).to_struct_array()


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and convert curly apostrophes to ASCII to match the lexicon."""
    return pc.replace_substring(pc.utf8_lower(texts), "’", "'")
