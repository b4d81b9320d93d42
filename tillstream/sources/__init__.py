"""Data sources: input tables, topics, the schema registry and the load generator."""
