"""Storage for job output: scratch tables, committed versions and the release format."""
