"""Readers for the corpus of track files and the catalogue tables, and writers for exports."""
