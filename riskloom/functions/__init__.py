"""Column expressions shared by the operators (validity, instants, maps)."""
