"""termpulse: rank catalogue terms by the sentiment of the short posts that mention them.

The library is a set of DataFrame transforms. The same transforms build the
batch backfill and the Structured Streaming jobs, so a result computed from a
stream equals the one a backfill computes from the same rows.

Layout:

- ``sources``: readers for posts, the term catalogue, the lexicon and result feeds.
- ``functions``: column expressions (cleaning, tokenizing, rating, bands, JSON).
- ``operators``: DataFrame-to-DataFrame steps (matching, scoring, windows, leaderboards).
- ``plans``: end-to-end jobs over a folder of tables, one function per job.
- ``streaming``: the streaming rating job and the streaming leaderboard.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
