"""Health and traffic metrics for the order gateway, derived from its messages."""
