"""Readers for event files, landed objects, arrival notifications and the raw lake."""
