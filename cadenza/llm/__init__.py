"""Operators that turn raw web text into training data, and the reports built on them."""
