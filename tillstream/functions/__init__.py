"""Column expressions for timestamps, UTF-8 text, strict JSON and Avro."""
