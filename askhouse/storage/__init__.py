"""Table storage, lakehouse layers, and scratch space for intermediate results."""
