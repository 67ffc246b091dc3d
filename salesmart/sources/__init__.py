"""Reading the star tables with declared schemas, and writing marts."""
