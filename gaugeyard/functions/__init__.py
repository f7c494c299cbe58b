"""Column expressions shared by the jobs: time, numbers, attribute text and labels."""
