"""Readers for landed files, archives, topics and database queries."""
