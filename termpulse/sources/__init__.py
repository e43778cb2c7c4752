"""Readers: posts (batch or stream), the term catalogue, the lexicon and result feeds."""
