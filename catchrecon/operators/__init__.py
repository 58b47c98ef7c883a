"""Table-to-table operators of the two estimates and their comparison."""
