"""Jobs and reports on truck trips."""
