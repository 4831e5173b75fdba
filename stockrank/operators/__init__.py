"""Relational building blocks of the scoring jobs, as DataFrame functions."""
