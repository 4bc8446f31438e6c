"""Embedding, similarity search and classification of plots, pitches and open-ended answers."""
