"""Reusable DataFrame operators: rankings, statistics, sequences, vectors, loads."""
