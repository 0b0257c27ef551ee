"""Readers and writers: tables, raw CSV export lines, saved models, shared folders."""
