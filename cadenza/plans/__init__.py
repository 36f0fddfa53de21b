"""Analyses composed from the operators, each a function of (spark, folder of tables)."""
