"""Labour-market analytics beyond the dashboard: pay, skills, benefits and trends."""
