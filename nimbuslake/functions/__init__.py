"""Column expressions shared by the operators. Everything here is built from
Spark SQL functions, so it stays inside whole-stage code generation."""
