"""Incremental and streaming jobs over the vaccination report feed."""
