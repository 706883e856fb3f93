"""Jobs and reports on the product catalogue and its change log."""
