"""Column expressions for type casting, dates, money, postcodes, geometry and JSON text."""
