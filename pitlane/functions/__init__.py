"""Column expressions: lenient number text, lap and duration times, race-start instants, key hashing."""
