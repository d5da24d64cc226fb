"""DataFrame operators: reconciliation, roll-ups, rankings, measures, checks and planning."""
