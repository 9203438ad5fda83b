"""Analyses over the typed transaction table, each a DataFrame-to-DataFrame function."""
