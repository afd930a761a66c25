"""Column expressions used by the loads."""
