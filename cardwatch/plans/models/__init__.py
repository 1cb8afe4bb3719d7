"""Models trained on transaction data. Each is saved to a warehouse and loaded from it for scoring."""
