"""The periodic refresh pipeline: scoring and report steps, reports and label tables."""
