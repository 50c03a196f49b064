"""Keyed DataFrame operators: returns, indicators, risk, weights, moments, allocation, forecasts."""
