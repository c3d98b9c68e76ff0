"""Column expressions shared by the jobs: text, dates, amounts, identity, JSON."""
