"""Analyses, findings, load jobs and reports: each returns a lazy DataFrame."""
