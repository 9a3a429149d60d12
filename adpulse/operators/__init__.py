"""DataFrame-to-DataFrame operators: attribution, metrics, cleaning, checks, synthesis."""
