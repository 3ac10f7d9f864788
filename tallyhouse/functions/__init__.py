"""Column expressions for parsing untrusted text and handling dates, names and money."""
