"""Models trained on the invoice history."""
