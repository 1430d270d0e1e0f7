"""Column expressions shared by the loaders, audits and reports."""
