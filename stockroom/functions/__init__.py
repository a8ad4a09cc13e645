"""Column expressions shared by the jobs (time text, day lags, truncated means, key text)."""
