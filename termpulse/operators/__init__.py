"""DataFrame-to-DataFrame steps of the rating jobs and the leaderboard."""
