"""Column expressions: text cleaning, dates, log positions and string similarity."""
