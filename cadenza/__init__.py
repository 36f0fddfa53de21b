"""cadenza: Spark-native analytics for music-track catalogues.

The package turns a corpus of per-track files into a typed catalogue table and
runs the catalogue analyses on it: yearly counts, means and exact quartiles,
correlation of yearly trends, genre-tag co-occurrence, and a linear model of
release year.  Every operator is a function from DataFrame to DataFrame, so
Catalyst plans, prunes and pushes down the whole chain.
"""

__all__ = ["schema", "session"]
