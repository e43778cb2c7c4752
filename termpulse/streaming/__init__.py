"""Structured Streaming jobs: the rating job and the streaming leaderboard."""
