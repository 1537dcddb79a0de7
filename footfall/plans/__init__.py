"""Lazy query plans for the sets of metric tables that the batch jobs publish."""
