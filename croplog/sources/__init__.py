"""Table definitions, dataset reads and versioned publishing."""
