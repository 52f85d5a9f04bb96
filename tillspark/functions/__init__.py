"""Column expressions: pricing rules and report shaping."""
