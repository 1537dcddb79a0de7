"""Writers for metric tables, the raw lake and incremental batch tables."""
