"""Column-level building blocks: pure expressions over Spark columns."""
