"""Relational and ordered building blocks composed from DataFrame operations."""
