"""Cleaning, normalising and reshaping viewing profiles."""
