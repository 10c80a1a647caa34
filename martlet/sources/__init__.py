"""Schemas, table loading, files, JDBC and stored tables."""
