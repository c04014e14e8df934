"""Column expressions that standardize text, time and money handling across jobs."""
