"""Column expressions for access-log fields. None of them runs Python on executors."""
