"""Reading the landed tables and writing raw feeds and marts."""
