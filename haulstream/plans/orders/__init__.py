"""Jobs and reports on shop orders."""
