"""Dashboard KPIs and the job that refreshes their tables."""
