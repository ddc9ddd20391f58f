"""Predictive models. Each trains on historical data only and returns predictions alongside actual values."""
