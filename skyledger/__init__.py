"""Load, audit and analyse daily weather readings for any number of cities with Spark."""
