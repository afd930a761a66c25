"""The warehouse, its restartable runs and the jobs over it."""
