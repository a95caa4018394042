"""Readers, cleaning jobs and sinks for the raw tables."""
