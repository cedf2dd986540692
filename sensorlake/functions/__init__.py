"""Column expressions shared by the jobs: channel lists, vibration measures,
tolerant parsing and reproducible hashing."""
