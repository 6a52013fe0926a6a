"""Reading and writing tables, archives and message folders."""
