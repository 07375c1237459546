"""Column expressions for timestamps, message decoding and typed payload fields."""
