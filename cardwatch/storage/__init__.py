"""Table storage: a warehouse for persistent results and scratch space for intermediate data."""
