"""DataFrame -> DataFrame operators for keyed, windowed, out-of-order events."""
