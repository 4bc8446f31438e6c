"""Centroid training and evaluation."""
