"""Column expressions: every function takes and returns ``Column`` objects
built only from Spark built-ins, so they stay inside whole-stage codegen."""
