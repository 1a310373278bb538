"""Employer analytics: entity resolution, headcount and company profiles."""
