"""Column expressions built from native Spark functions. Parsers and validators never raise on malformed input.

Each step of building an expression is a JVM call, and a streaming query rebuilds the same ones for every micro-batch.
Expressions are immutable and session-independent, so the larger builders take column names and are memoized.
"""
