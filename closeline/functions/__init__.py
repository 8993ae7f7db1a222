"""Column builders: payload text, strict JSON, record values and record rules."""
