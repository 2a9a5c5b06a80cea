"""Table operators: ordering, wrangling, summaries, windows, encoders, models, statistics and chart tables."""
