"""DataFrame-to-DataFrame operators: cleaning, counting, history, quality, geography."""
