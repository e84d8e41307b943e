"""Readers and writers: the event log, profiles, the cohort store, extracts and reports."""
