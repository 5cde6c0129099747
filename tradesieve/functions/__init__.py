"""Column expressions for time arithmetic, payload type casting, business rules and display formatting."""
