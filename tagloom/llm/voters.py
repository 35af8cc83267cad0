"""Lexicon and pattern voters (labelling functions) for the toxicity model. Each either fires on a text or abstains."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagloom.llm.words import ALPHANUMERIC, Words, split_words

# Abusive English words by category; a trailing * matches any suffix.
LEXICONS = {
    "stupidity": "cretin* dimwit* dumb dumbass* fool fools idiot* imbecile* moron* stupid*",
    "contempt": "clown clowns failure loser* pathetic useless worthless",
    "disgust": "disgusting filth* garbage repulsive revolting scum* trash vile",
    "dehumanising": "cockroach* maggot* parasite* subhuman* vermin",
    "name_calling": "asshole* bastard* bitch* creep creeps jerk jerks prick pricks slut* whore*",
    "profanity": "bullshit* crap damn fuck* motherfuck* piss* shit* stfu wtf",
}
# Abusive phrases, as RE2 patterns matched against the lowercased text.
PATTERNS = {
    "direct_insult": r"\byou(?:'re| are)? (?:such |so |just )?(?:an? )?(?:dumb|fool|idiot|loser|moron|pathetic|stupid)",
    "dismissal": r"\b(?:drop dead|get lost|go to hell|nobody likes you|screw you|shut up)\b",
    "hatred": r"\bi (?:despise|hate) you\b",
    "masked_profanity": r"\b(?:f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|[i1]d[i1]0t|m0r0n|stup1d)",
    "threat": r"\b(?:i(?:'ll| will|'m going to) (?:beat|destroy|hurt|kill) you|kill yourself)\b",
}

# Matches are dense in a text if they reach both this count and this fraction of its words.
DENSE_COUNT, DENSE_SHARE = 2, 0.005
# The votes for a text are packed into a signed 64-bit bitmask.
MAX_VOTERS = 63

# Larger lexicons are matched in batches to stay within the regex size limit.
_ENTRIES_PER_SEARCH = 2_000
# Non-ASCII quotation marks, dashes and spaces, which would otherwise be treated as part of a word.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{A1}\x{AB}\x{BB}\x{BF}\x{2000}-\x{206F}]+"


class VoteResult(NamedTuple):
    """The words, per-lexicon match counts and votes for a batch of texts."""

    words: Words
    hits: np.ndarray
    votes: np.ndarray


@dataclass(frozen=True)
class Voters:
    """A set of voters: two per lexicon (any match and dense matches) and one per pattern."""

    lexicons: Mapping[str, str] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    def __post_init__(self) -> None:
        if not self.lexicons or len(self.names) > MAX_VOTERS:
            raise ValueError(
                f"there must be a lexicon, and no more than {MAX_VOTERS} voters"
            )

    @property
    def names(self) -> list[str]:
        return [
            f"{mode}_{name}" for mode in ("any", "dense") for name in self.lexicons
        ] + list(self.patterns)

    def read(self, texts: pa.Array) -> VoteResult:
        lowercased = pc.utf8_lower(texts.fill_null(""))
        words = tokenize(lowercased)
        # Prefilter against all lexicons at once, so that only the few matching words are checked per lexicon.
        is_match = _lexicon_membership(words.vocabulary, self.lexicons.values())[
            words.codes
        ]
        rows = words.owners[is_match]
        matches = words.vocabulary.take(words.codes[is_match])
        hits = np.column_stack(
            [
                np.bincount(rows, _lexicon_membership(matches, [lexicon]), len(texts))
                for lexicon in self.lexicons.values()
            ]
        )
        regex_votes = [
            np.asarray(pc.match_substring_regex(lowercased, pattern))
            for pattern in self.patterns.values()
        ]
        return VoteResult(
            words,
            hits,
            np.column_stack(
                [hits > 0, is_dense(hits, words.counts[:, None]), *regex_votes]
            ),
        )


def tokenize(lowercased_texts: pa.Array) -> Words:
    return split_words(
        pc.replace_substring_regex(lowercased_texts, _UNICODE_PUNCTUATION, " "),
        ALPHANUMERIC,
    )


def is_dense(hits: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return hits >= np.maximum(DENSE_COUNT, DENSE_SHARE * n_words)


def _lexicon_membership(words: pa.Array, lexicons: Iterable[str]) -> np.ndarray:
    is_match = np.zeros(len(words), np.bool_)
    for entries in batched(
        (entry for lexicon in lexicons for entry in lexicon.split()),
        _ENTRIES_PER_SEARCH,
    ):
        alternation = "|".join(
            rf"\Q{entry[:-1]}\E" if entry.endswith("*") else rf"\Q{entry}\E$"
            for entry in entries
        )
        is_match |= np.asarray(pc.match_substring_regex(words, f"^(?:{alternation})"))
    return is_match
