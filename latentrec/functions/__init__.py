"""Column expressions shared by the operators: parsing rules, vector math, formatting."""
