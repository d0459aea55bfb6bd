"""Column expressions: built-in Spark functions only, so every expression
stays inside whole-stage code generation and reads the same in batch and
streaming plans."""
