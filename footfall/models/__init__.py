"""Models trained on historical events, each with evaluation metrics."""
