"""Predictive models fitted to historical data. Training uses aggregations, so it needs few passes over the data."""
