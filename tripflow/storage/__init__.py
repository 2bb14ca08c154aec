"""File and table storage for job output and intermediate data."""
