"""DataFrame-to-DataFrame operators of the matchup model."""
