"""Readers and writers for input tables, landing directories, CSV files and persisted tables."""
