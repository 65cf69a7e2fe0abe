"""DataFrame-to-DataFrame operators: table builders, merges, contract and quality rules."""
