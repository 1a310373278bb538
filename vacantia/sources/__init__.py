"""Input file readers and table storage."""
