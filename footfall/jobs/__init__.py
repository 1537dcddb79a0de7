"""Batch jobs: each reads its input, writes its tables and reports what it wrote."""
