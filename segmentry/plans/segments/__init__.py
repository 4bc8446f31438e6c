"""Profile scoring against stored centroids, and segment analysis."""
