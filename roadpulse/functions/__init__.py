"""Column expressions: payload codec, event times, alert rules, display formats."""
