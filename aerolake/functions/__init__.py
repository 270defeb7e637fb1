"""Column expressions shared by the jobs: calendar, numbers, text, hashing, time."""
