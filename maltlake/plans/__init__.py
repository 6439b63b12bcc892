"""Composite jobs: bronze to silver, silver to gold, and the daily refresh that chains them."""
