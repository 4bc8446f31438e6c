"""Customer and segment history derived from the label archive."""
