"""Defaults shared by the jobs.

Window length, slide and lateness follow the rating job's command-line
defaults: 40 second windows reported every 8 seconds. Size bounds guard every
place where a dimension table is shipped whole to the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

# Window length and slide of the rating job, in seconds.
WINDOW_LENGTH_S = 40
WINDOW_SLIDE_S = 8
# Allowed lateness of an event-time stream, in seconds.
ALLOWED_LATENESS_S = 5 * 60

# Language the rating job keeps.
DEFAULT_LANG = "en"

# Upper bounds on dimension sizes before they are inlined into a plan
# (as hashed IN-sets) or broadcast. Beyond them the jobs fall back to
# shuffle joins, which are slower but unbounded.
MAX_INLINE_WORDS = 200_000
MAX_INLINE_SCORE_VALUES = 64
MAX_BROADCAST_BYTES = 256 << 20

# Number of arrival-time ranges (cut at quantiles) used to compute per-row
# watermarks: each range's rows are sorted in one task.
ARRIVAL_BUCKETS = 512


@dataclass(frozen=True)
class MatchOptions:
    """How posts are cleaned and matched against synonyms.

    case_fold: lower-case the text before cleaning, so capitals count.
    phrases: let multi-word synonyms match consecutive tokens.
    """

    case_fold: bool = False
    phrases: bool = False


@dataclass(frozen=True)
class WindowSpec:
    """An epoch-aligned window family [k*slide, k*slide + length)."""

    length_s: int = WINDOW_LENGTH_S
    slide_s: int = WINDOW_SLIDE_S

    def __post_init__(self) -> None:
        if self.length_s <= 0 or self.slide_s <= 0:
            raise ValueError("window length and slide must be positive")
