"""Reading tables, the CSV stage, and writing tables and views."""
