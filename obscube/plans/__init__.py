"""Dataset build stages, and the stores that persist their intermediate results in the run directory."""
