"""Readers and writers: submissions, lookups, encrypted files, CSV exports."""
