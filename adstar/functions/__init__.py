"""Column expressions shared by every job: number, date and text cleaning and the
name-based classifiers. All are built-in Spark expressions, so they stay inside
whole-stage code generation."""
