"""Reading the lending tables, staging intermediate tables and delivering results."""
