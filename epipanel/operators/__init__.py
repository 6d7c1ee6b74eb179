"""Panel operators built from DataFrame, window and aggregate primitives."""
