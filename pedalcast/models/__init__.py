"""Tweedie demand models: fitting, tuning, scoring and explanation."""
