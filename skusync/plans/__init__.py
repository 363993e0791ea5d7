"""Plans that compose the operators into the sync's jobs."""
