"""Query plans: the warehouse and the dashboard, quality, usage and forecast queries."""
