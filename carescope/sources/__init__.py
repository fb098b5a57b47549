"""Readers and writers for the study's input tables and result files."""
