"""Column expressions: code keys, periods, names, ages and labels."""
