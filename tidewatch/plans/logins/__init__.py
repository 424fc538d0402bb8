"""Detection of suspicious login failures and related attack patterns."""
