"""Structured Streaming jobs over the lap-timing and pit-stop feeds."""
