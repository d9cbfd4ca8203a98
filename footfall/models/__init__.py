"""Models that train on and score clickstream data."""
