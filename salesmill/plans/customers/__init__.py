"""Customer analytics over the cleaned shop orders."""
