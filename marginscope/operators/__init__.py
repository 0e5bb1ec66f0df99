"""DataFrame-in, DataFrame-out operators: checks, cleaning, allocation, facts, mart, ranking."""
