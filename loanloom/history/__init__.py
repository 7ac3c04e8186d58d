"""Loan and customer change history that full reloads would overwrite, and the default analytics built on it."""
