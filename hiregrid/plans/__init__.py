"""Query and job entry points: each takes a session and a folder of tables."""
