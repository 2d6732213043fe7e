"""DataFrame-in, DataFrame-out operators of the recommender."""
