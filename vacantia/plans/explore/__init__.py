"""Data exploration: ad hoc SQL, pagination, sampling, approximate aggregates and predefined views."""
