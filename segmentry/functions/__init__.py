"""SQL and column expressions, and small numpy helpers that run on executors."""
