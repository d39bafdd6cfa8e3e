"""Predictive models trained on the books. Each model uses only data available at its as-of date."""
