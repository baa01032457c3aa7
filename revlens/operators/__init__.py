"""DataFrame-to-DataFrame operators: rankings, checks, graph algorithms and merges."""
