"""Column expressions and other per-value helpers. None of them starts a job."""
