"""Column expressions for type parsing, surrogate keys, monetary amounts, ages and distances."""
