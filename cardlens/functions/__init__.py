"""Column expressions shared by the jobs; all built-in, so they run inside
whole-stage code generation."""
