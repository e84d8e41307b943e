"""Column expressions shared by the jobs: business time, text checks and small statistics."""
