"""Column-level building blocks: JSON record access, skill matching, time."""
