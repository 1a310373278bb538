"""Data quality reports for deliveries and loaded tables."""
