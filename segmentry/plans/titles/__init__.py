"""Title viewership analysis by segment."""
