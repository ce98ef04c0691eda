"""Independent recomputation of published metrics from source tables, and cross-source reconciliation."""
