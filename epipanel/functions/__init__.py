"""Column-level functions used by the plans."""
