"""Column expressions for numbers, text, maps and JSON documents."""
