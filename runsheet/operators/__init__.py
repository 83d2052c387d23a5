"""Domain-agnostic DataFrame operators: upserts, ranking, interval sweeps and graph algorithms."""
