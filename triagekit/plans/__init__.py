"""Whole jobs composed from operators, and named reports over a folder of tables."""
