"""Column-level helpers shared by the operators: money arithmetic and display labels."""
