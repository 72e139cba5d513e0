"""Report operators. Each takes a :class:`stackpulse.Fleet` and returns a DataFrame."""
