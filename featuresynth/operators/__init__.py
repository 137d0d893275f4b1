"""Table operators: integrity checks, features, sketches, redaction and synthesis."""
