"""Cleaning, exploration and Tweedie forecasting of hourly bike rentals on Spark."""

__version__ = "0.1.0"
