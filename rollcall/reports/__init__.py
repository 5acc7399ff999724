"""The standard reports. Ranked reports store each row's rank in a ``place`` column."""
