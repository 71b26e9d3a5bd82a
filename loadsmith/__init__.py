"""loadsmith."""
