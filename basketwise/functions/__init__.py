"""Column helpers, exact distributed quantiles, histograms and ranking."""
