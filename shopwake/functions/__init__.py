"""Column expressions for JSON, wire formats, UTC dates and times, money and text."""
